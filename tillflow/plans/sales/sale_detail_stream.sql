SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, gender AS user_gender,
    trunc((dt - birthday) / 365)::INTEGER AS user_age, user_level, sku_price, sku_name, dt
FROM timely_sales LEFT JOIN current_users ON id = user_id
