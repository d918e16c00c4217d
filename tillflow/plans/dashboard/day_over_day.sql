WITH facts AS (
    SELECT 'launches' AS metric, log_date AS dt, 1 AS value FROM launches
    UNION ALL SELECT 'dau', log_date, 1 FROM first_launches
    UNION ALL SELECT 'new_mid', min(log_date), 1 FROM launches GROUP BY mid
    UNION ALL SELECT 'order_amount', create_date, total_amount FROM current_orders
), daily AS (
    SELECT dt, m.metric, coalesce(sum(value) FILTER (f.metric = m.metric), 0)::DECIMAL(28, 2) AS value
    FROM facts f, (VALUES ('launches'), ('dau'), ('new_mid'), ('order_amount')) m(metric) GROUP BY ALL
)
SELECT t.dt, t.metric, t.value, y.value AS previous_value,
    100 * (t.value - y.value)::DOUBLE / nullif(y.value, 0)::DOUBLE AS change_pct
FROM daily t LEFT JOIN daily y ON y.metric = t.metric AND y.dt = t.dt - 1
