WITH totals AS (
    SELECT dt, sku_id, coalesce(sum(sku_price::DECIMAL(28, 2) * sku_num), 0)::DECIMAL(28, 2) AS amount,
        coalesce(sum(sku_num), 0)::BIGINT AS units, count(DISTINCT user_id) AS buyers
    FROM current_sales WHERE sku_id IS NOT NULL GROUP BY ALL
)
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY amount DESC, sku_id))::INTEGER AS place, sku_id, amount, units, buyers
FROM totals QUALIFY place <= 10
