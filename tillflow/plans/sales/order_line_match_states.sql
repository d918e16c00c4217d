SELECT coalesce(l.order_id, o.id) AS order_id, l.id AS order_detail_id,
    CASE WHEN o.id IS NULL THEN 'line_only' WHEN l.id IS NULL THEN 'order_only' ELSE 'matched' END AS match_state,
    o.create_date AS dt, o.user_id, l.sku_id, epoch_us(l.arrival_ts) // 1000 - epoch_us(o.arrival_ts) // 1000 AS gap_ms
FROM current_lines l FULL JOIN current_orders o ON o.id = l.order_id
