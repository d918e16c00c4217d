WITH launches AS (
    SELECT *, epoch_ms(ts)::DATE AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM startup_logs WHERE mid IS NOT NULL
), first_launches AS (
    SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
), device_events AS (
    SELECT * FROM event_logs WHERE mid IS NOT NULL
), windowed_events AS (
    SELECT *, (floor(ts / 10000)::BIGINT + step) * 10000 AS window_end FROM device_events, range(1, 31) AS steps(step)
), alerting_windows AS (
    SELECT mid, window_end FROM windowed_events GROUP BY ALL
    HAVING count(DISTINCT uid) FILTER (evid = 'coupon') >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
), device_links AS (
    SELECT mid, uid FROM launches WHERE uid IS NOT NULL UNION SELECT mid, uid FROM device_events WHERE uid IS NOT NULL
), verdicts AS (
    SELECT mid, is_abuse FROM device_reviews WHERE is_abuse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY reviewed_ts DESC, review_id DESC) = 1
), order_versions AS (
    SELECT * REPLACE (try_cast(total_amount AS DECIMAL(18, 2)) AS total_amount),
        try_cast(create_time[:10] AS DATE) AS create_date, create_time[12:13] AS create_hour,
        epoch_ms(try_cast(create_time AS TIMESTAMP)) AS create_ms
    FROM order_info
    WHERE id IS NOT NULL AND strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
), current_orders AS (
    SELECT * FROM order_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), line_versions AS (
    SELECT * REPLACE (try_cast(order_price AS DECIMAL(18, 2)) AS order_price, try_cast(sku_num AS INTEGER) AS sku_num)
    FROM order_detail WHERE id IS NOT NULL
), current_lines AS (
    SELECT * FROM line_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), user_versions AS (
    SELECT * REPLACE (
        CASE WHEN strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday THEN try_cast(birthday AS DATE) END AS birthday
    )
    FROM user_info WHERE id IS NOT NULL
), current_users AS (
    SELECT * FROM user_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), current_sales AS (
    SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.create_ms, o.user_id, l.sku_id,
        l.order_price AS sku_price, l.sku_name, l.sku_num, o.create_date AS dt,
        greatest(l.arrival_ts, o.arrival_ts) AS arrived, u.gender AS user_gender, u.user_level,
        trunc((o.create_date - u.birthday) / 365)::INTEGER AS user_age,
        regexp_extract_all(lower(coalesce(l.sku_name, '')), '\p{Han}|(?:[^\PL\p{Han}]|[^\PN\p{Han}])+') AS tokens
    FROM current_lines l JOIN current_orders o ON o.id = l.order_id LEFT JOIN current_users u ON u.id = o.user_id
), timely_sales AS (
    SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
        l.order_price AS sku_price, l.sku_name, o.create_date AS dt, greatest(l.arrival_ts, o.arrival_ts) AS arrived
    FROM line_versions l JOIN order_versions o
        ON o.id = l.order_id AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, o.seq DESC) = 1
), searches AS (
    SELECT *, list_distinct(regexp_extract_all(lower(keyword), '\p{Han}|(?:[^\PL\p{Han}]|[^\PN\p{Han}])+')) AS terms
    FROM search_requests
), search_hits AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY len(tokens), order_detail_id) AS place
    FROM searches JOIN current_sales USING (dt) WHERE len(terms) > 0 AND list_has_all(tokens, terms)
), log_lines AS (
    SELECT seq, epoch_us(arrival_ts) // 1000 AS ts,
        CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS body
    FROM (SELECT DISTINCT * FROM collector_lines)
), feed_entries AS (
    SELECT seq, arrival_ts, body IS NULL AS malformed, body ->> 'database' AS database_name,
        body ->> 'table' AS table_name, body ->> 'entry_type' AS entry_type, body ->> 'type' AS change_type,
        json_extract(body, '$.data[*]') AS data
    FROM (
        SELECT DISTINCT seq, arrival_ts, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS body
        FROM change_feed
    )
), feed_rows AS (
    SELECT *, fields ->> 'id' AS id
    FROM (
        SELECT seq, arrival_ts, table_name, change_type, unnest(data) AS fields,
            (generate_subscripts(data, 1) - 1)::INTEGER AS pos
        FROM feed_entries WHERE database_name = 'shop' AND entry_type = 'ROWDATA'
    )
), feed_orders AS (
    SELECT *, try_cast(create_time[:10] AS DATE) AS create_date,
        try_cast(fields ->> 'total_amount' AS DECIMAL(18, 2)) AS total_amount
    FROM (SELECT *, fields ->> 'create_time' AS create_time FROM feed_rows)
    WHERE table_name = 'order_info' AND change_type = 'INSERT' AND id IS NOT NULL
        AND strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
), feed_profiles AS (
    SELECT id, fields ->> 'gender' AS gender, fields ->> 'user_level' AS user_level, fields ->> 'birthday' AS birthday
    FROM feed_rows WHERE table_name = 'user_info' AND change_type IN ('INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
), feed_sales AS (
    SELECT l.id AS order_detail_id, o.id AS order_id, o.fields ->> 'order_status' AS order_status, o.create_time,
        o.fields ->> 'user_id' AS user_id, l.fields ->> 'sku_id' AS sku_id, gender AS user_gender,
        CASE WHEN strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday
            THEN trunc((o.create_date - try_cast(birthday AS DATE)) / 365)::INTEGER END AS user_age,
        user_level, try_cast(l.fields ->> 'order_price' AS DECIMAL(18, 2)) AS sku_price,
        l.fields ->> 'sku_name' AS sku_name, o.create_date AS dt
    FROM feed_rows l
    JOIN feed_orders o
        ON o.id = (l.fields ->> 'order_id') AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000
    LEFT JOIN feed_profiles p ON p.id = (o.fields ->> 'user_id')
    WHERE l.table_name = 'order_detail' AND l.change_type = 'INSERT' AND l.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, l.pos DESC, o.seq DESC, o.pos DESC) = 1
)
