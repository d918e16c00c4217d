WITH credited AS (
    SELECT create_date AS dt, s.seq IS NOT NULL AS attributed, s.ch, total_amount
    FROM current_orders o LEFT JOIN startup_logs s ON s.uid = o.user_id AND s.ts BETWEEN create_ms - 86400000 AND create_ms
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC, s.seq DESC) = 1
)
SELECT dt, attributed, ch, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM credited GROUP BY ALL
