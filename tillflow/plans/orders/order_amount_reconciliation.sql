WITH summed AS (
    SELECT o.id AS order_id, count(l.id) AS line_count, o.total_amount,
        CASE WHEN count(order_price + sku_num) = count(*) THEN sum(order_price::DECIMAL(28, 2) * sku_num) END::DECIMAL(28, 2)
            AS line_amount
    FROM current_orders o LEFT JOIN current_lines l ON l.order_id = o.id GROUP BY ALL
)
SELECT *, (total_amount - line_amount)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN line_count = 0 THEN 'no_lines' WHEN difference IS NULL THEN 'unreadable'
        WHEN difference = 0 THEN 'equal' ELSE 'differs'
    END AS verdict
FROM summed
