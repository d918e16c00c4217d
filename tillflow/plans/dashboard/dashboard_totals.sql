WITH days AS (SELECT log_date AS dt FROM launches UNION SELECT create_date FROM current_orders),
debuts AS (SELECT min(log_date) AS log_date FROM launches GROUP BY mid)
SELECT dt, id, name,
    CASE id
        WHEN 'dau' THEN (SELECT count(*) FROM first_launches WHERE log_date = dt)
        WHEN 'new_mid' THEN (SELECT count(*) FROM debuts WHERE log_date = dt)
        ELSE (SELECT coalesce(sum(total_amount), 0) FROM current_orders WHERE create_date = dt)
    END::DECIMAL(28, 2) AS value
FROM days, (VALUES ('dau', 'Active devices'), ('new_mid', 'New devices'), ('order_amount', 'Order amount')) cards(id, name)
