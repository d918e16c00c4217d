SELECT
    CASE
        WHEN malformed THEN 'malformed'
        WHEN database_name = 'shop' AND entry_type = 'ROWDATA' AND table_name || ' ' || change_type
            IN ('order_info INSERT', 'order_detail INSERT', 'user_info INSERT', 'user_info UPDATE') THEN 'forwarded'
        ELSE 'dropped'
    END AS outcome,
    database_name, table_name, entry_type, change_type,
    count(*) AS entries, sum(coalesce(len(data), 0))::BIGINT AS changed_rows
FROM feed_entries GROUP BY ALL
