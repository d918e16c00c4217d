SELECT create_date, create_time[12:13] AS create_hour, count(*) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT * FROM feed_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
GROUP BY ALL
