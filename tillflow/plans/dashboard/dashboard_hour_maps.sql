WITH hourly AS (
    SELECT 'dau' AS metric, log_date AS dt, log_hour AS hour, count(*)::DECIMAL(28, 2) AS value
    FROM first_launches GROUP BY ALL
    UNION ALL SELECT 'order_amount', create_date, create_hour, coalesce(sum(total_amount), 0)::DECIMAL(28, 2)
    FROM current_orders GROUP BY ALL
), maps AS (
    SELECT metric, dt, map(list(hour ORDER BY hour), list(value ORDER BY hour)) AS hours FROM hourly GROUP BY ALL
)
SELECT t.metric, t.dt, t.hours AS today, coalesce(y.hours, MAP {}) AS yesterday
FROM maps t LEFT JOIN maps y ON y.metric = t.metric AND y.dt = t.dt - 1
