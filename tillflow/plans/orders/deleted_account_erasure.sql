WITH accounts AS (
    SELECT id, change_type = 'DELETE' AS deleted, fields ->> 'login_name' AS login_name
    FROM feed_rows WHERE table_name = 'user_info' AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
), marked AS (
    SELECT o.id, create_date, total_amount, coalesce(deleted, false) AS erased,
        CASE WHEN NOT erased THEN fields END AS kept, CASE WHEN NOT erased THEN login_name END AS login_name
    FROM feed_orders o LEFT JOIN accounts a ON a.id = (fields ->> 'user_id')
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY seq DESC, pos DESC) = 1
)
SELECT id, create_date, total_amount, erased, kept ->> 'user_id' AS user_id, login_name,
    kept ->> 'consignee' AS consignee,
    (kept ->> 'consignee_tel')[:3] || '****' || (kept ->> 'consignee_tel')[8:] AS consignee_tel,
    kept ->> 'delivery_address' AS delivery_address, kept ->> 'order_comment' AS order_comment
FROM marked
