SELECT order_detail_id, order_id, user_id, sku_id, sku_name, sku_price, len(tokens)::INTEGER AS token_count,
    row_number() OVER (ORDER BY len(tokens), order_detail_id) AS place
FROM current_sales WHERE dt = DATE '2024-03-01' AND list_has_all(tokens, ['耳', '机', '无', '线'])
