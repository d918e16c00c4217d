WITH placed AS (
    SELECT * FROM feed_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
), fates AS (
    SELECT id, change_type = 'DELETE' OR (fields ->> 'order_status') = 'cancelled' AS lost
    FROM feed_rows WHERE table_name = 'order_info' AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
)
SELECT create_date, count(*) AS placed_orders, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS placed_amount,
    count(*) FILTER (lost) AS lost_orders, coalesce(sum(total_amount) FILTER (lost), 0)::DECIMAL(28, 2) AS lost_amount,
    (placed_amount - lost_amount)::DECIMAL(28, 2) AS net_amount
FROM placed JOIN fates USING (id) GROUP BY create_date
