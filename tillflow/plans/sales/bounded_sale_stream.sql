WITH heads AS (
    SELECT * FROM order_info_loads
    WHERE id IS NOT NULL AND strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
), parts AS (
    SELECT * FROM order_detail_loads WHERE id IS NOT NULL AND order_id IS NOT NULL
), reached AS (
    SELECT load_no,
        (SELECT max(epoch_us(arrival_ts)) FROM heads WHERE heads.load_no < loads.load_no) AS by_orders,
        (SELECT max(epoch_us(arrival_ts)) FROM parts WHERE parts.load_no < loads.load_no) AS by_lines
    FROM (SELECT load_no FROM heads UNION SELECT load_no FROM parts) loads
), watermarks AS (
    SELECT load_no, least(by_orders, by_lines) - 600000000 AS watermark FROM reached
    WHERE by_orders IS NOT NULL AND by_lines IS NOT NULL
), paired AS (
    SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
        try_cast(l.order_price AS DECIMAL(18, 2)) AS sku_price, l.sku_name, try_cast(o.create_time[:10] AS DATE) AS dt
    FROM (FROM parts LEFT JOIN watermarks USING (load_no) WHERE coalesce(epoch_us(arrival_ts) > watermark, true)) l
    JOIN (FROM heads LEFT JOIN watermarks USING (load_no) WHERE coalesce(epoch_us(arrival_ts) > watermark, true)) o
        ON o.id = l.order_id AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, o.seq DESC) = 1
)
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, gender AS user_gender,
    trunc((dt - birthday) / 365)::INTEGER AS user_age, user_level, sku_price, sku_name, dt
FROM paired LEFT JOIN current_users ON id = user_id
