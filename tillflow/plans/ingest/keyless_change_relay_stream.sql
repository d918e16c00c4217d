SELECT CASE table_name WHEN 'order_info' THEN 'order' WHEN 'user_info' THEN 'user' ELSE table_name END AS topic,
    id AS row_id, seq, pos, arrival_ts, fields::MAP(VARCHAR, VARCHAR) AS fields,
    count(*) OVER (PARTITION BY table_name, id) AS versions
FROM feed_rows
WHERE id IS NOT NULL AND (
    (table_name IN ('order_info', 'order_detail', 'user_info') AND change_type = 'INSERT')
    OR (table_name = 'user_info' AND change_type = 'UPDATE')
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, pos DESC) = 1
