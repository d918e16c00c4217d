WITH facts AS (
    SELECT 'dau' AS metric, log_date AS dt, log_hour AS hour, 1 AS value FROM first_launches
    UNION ALL SELECT 'order_amount', create_date, create_hour, total_amount FROM current_orders
), grid AS (
    SELECT metric, dt, printf('%02d', range) AS hour_of_day
    FROM (SELECT DISTINCT dt FROM facts), (VALUES ('dau'), ('order_amount')) metrics(metric), range(24)
)
SELECT g.metric, g.dt, hour_of_day,
    coalesce(sum(value) FILTER (f.dt = g.dt), 0)::DECIMAL(28, 2) AS today,
    coalesce(sum(value) FILTER (f.dt < g.dt), 0)::DECIMAL(28, 2) AS yesterday
FROM grid g LEFT JOIN facts f ON f.metric = g.metric AND f.hour = hour_of_day AND f.dt BETWEEN g.dt - 1 AND g.dt
GROUP BY ALL
