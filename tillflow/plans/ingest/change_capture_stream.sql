SELECT seq, pos,
    CASE table_name WHEN 'order_info' THEN 'order' WHEN 'user_info' THEN 'user' ELSE table_name END AS topic,
    arrival_ts, id AS row_id, fields::MAP(VARCHAR, VARCHAR) AS fields
FROM feed_rows
WHERE (table_name IN ('order_info', 'order_detail', 'user_info') AND change_type = 'INSERT')
    OR (table_name = 'user_info' AND change_type = 'UPDATE')
