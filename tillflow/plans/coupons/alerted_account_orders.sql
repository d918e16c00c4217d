WITH named AS (
    SELECT uid, min(window_end) AS first_alert_ms, count(DISTINCT mid) AS devices
    FROM windowed_events JOIN alerting_windows USING (mid, window_end) WHERE evid = 'coupon' AND uid IS NOT NULL GROUP BY uid
)
SELECT uid, first_alert_ms, devices, count(id) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM named LEFT JOIN current_orders ON user_id = uid AND create_ms >= first_alert_ms GROUP BY ALL
