SELECT id, fields ->> 'user_id' AS user_id, fields ->> 'order_status' AS order_status,
    try_cast(fields ->> 'total_amount' AS DECIMAL(18, 2)) AS total_amount,
    fields ->> 'create_time' AS create_time, fields ->> 'operate_time' AS operate_time, seq
FROM feed_rows WHERE table_name = 'order_info' AND change_type IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1 AND change_type <> 'DELETE'
