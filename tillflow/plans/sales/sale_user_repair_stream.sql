SELECT order_detail_id, user_id, gender AS user_gender, user_level,
    CASE WHEN arrival_ts <= arrived THEN 'on_time' WHEN arrival_ts > arrived THEN 'repaired' ELSE 'unknown' END AS profile_state
FROM timely_sales LEFT JOIN user_versions ON id = user_id
QUALIFY row_number() OVER (
    PARTITION BY order_detail_id
    ORDER BY if(arrival_ts <= arrived, [epoch_us(arrival_ts), seq], NULL) DESC NULLS LAST, arrival_ts, seq
) = 1
