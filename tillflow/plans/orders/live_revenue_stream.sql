SELECT create_date, create_hour, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM current_orders GROUP BY ALL
