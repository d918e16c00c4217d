SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, u.gender AS user_gender,
    trunc((dt - u.birthday) / 365)::INTEGER AS user_age, u.user_level, sku_price, sku_name, dt
FROM current_sales LEFT JOIN user_versions u ON u.id = user_id AND u.arrival_ts <= arrived
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY u.arrival_ts DESC, u.seq DESC) = 1
