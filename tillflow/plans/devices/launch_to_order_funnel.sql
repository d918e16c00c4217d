WITH accounts AS (
    SELECT uid, epoch_ms(ts)::DATE AS dt, min(ts) AS launch_ms FROM startup_logs WHERE uid IS NOT NULL GROUP BY ALL
), actions AS (
    SELECT uid, epoch_ms(ts)::DATE AS dt, evid, ts FROM event_logs
), viewers AS (
    SELECT uid, dt, min(ts) FILTER (evid = 'clickItem' AND ts >= launch_ms) AS view_ms
    FROM accounts LEFT JOIN actions USING (uid, dt) GROUP BY ALL
), carts AS (
    SELECT uid, dt, view_ms, min(ts) FILTER (evid = 'addCart' AND ts >= view_ms) AS cart_ms
    FROM viewers LEFT JOIN actions USING (uid, dt) GROUP BY ALL
)
SELECT dt, count(*) AS launched, count(view_ms) AS viewed, count(cart_ms) AS carted,
    count(*) FILTER (EXISTS (FROM current_orders WHERE user_id = uid AND create_date = dt AND create_ms >= cart_ms)) AS ordered
FROM carts GROUP BY dt
