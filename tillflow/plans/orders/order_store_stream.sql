SELECT * EXCLUDE (seq, arrival_ts, create_ms) REPLACE (consignee_tel[:3] || '****' || consignee_tel[8:] AS consignee_tel)
FROM current_orders
