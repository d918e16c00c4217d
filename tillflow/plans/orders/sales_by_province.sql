WITH ids AS (SELECT province_id FROM provinces UNION SELECT province_id FROM current_orders),
quantities AS (SELECT order_id, sum(sku_num) AS quantity FROM current_lines GROUP BY ALL),
totals AS (
    SELECT i.province_id, province_name, count(o.id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM ids i LEFT JOIN provinces p ON p.province_id = i.province_id
    LEFT JOIN current_orders o ON o.province_id IS NOT DISTINCT FROM i.province_id
    LEFT JOIN quantities ON order_id = o.id
    GROUP BY ALL
)
SELECT *, (rank() OVER (ORDER BY units DESC))::INTEGER AS place FROM totals
