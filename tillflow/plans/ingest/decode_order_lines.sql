SELECT seq, pos, arrival_ts, id, fields ->> 'order_id' AS order_id, fields ->> 'sku_id' AS sku_id,
    fields ->> 'sku_name' AS sku_name, try_cast(fields ->> 'order_price' AS DECIMAL(18, 2)) AS order_price,
    fields ->> 'img_url' AS img_url, try_cast(fields ->> 'sku_num' AS INTEGER) AS sku_num
FROM feed_rows WHERE table_name = 'order_detail' AND change_type = 'INSERT' AND id IS NOT NULL
