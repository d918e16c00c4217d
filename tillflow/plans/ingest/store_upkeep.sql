WITH held AS (
    SELECT 'events' AS store, arrival_ts::DATE AS dt, mid AS key FROM event_logs QUALIFY dt > max(dt) OVER () - 7
    UNION ALL
    SELECT 'orders', create_date, user_id FROM current_orders
    UNION ALL
    SELECT 'alerts', epoch_ms(max(window_end))::DATE, mid FROM alerting_windows GROUP BY mid, floor(window_end / 60000)
)
SELECT store, dt, count(*) AS row_count, count(DISTINCT key) AS key_count FROM held GROUP BY ALL
