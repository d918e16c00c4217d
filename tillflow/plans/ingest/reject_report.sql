WITH judged AS (
    SELECT 'startup_logs' AS source, seq, arrival_ts, [if(mid IS NULL, 'no_key', NULL)] AS problems FROM startup_logs
    UNION SELECT 'event_logs', seq, arrival_ts, [if(mid IS NULL, 'no_key', NULL)] FROM event_logs
    UNION SELECT 'order_info', seq, arrival_ts, [
        if(id IS NULL, 'no_key', NULL),
        if(strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time, NULL, 'bad_time'),
        if(try_cast(total_amount AS DECIMAL(18, 2)) IS NULL, 'bad_amount', NULL)
    ] FROM order_info
    UNION SELECT 'order_detail', seq, arrival_ts, [
        if(id IS NULL, 'no_key', NULL),
        if(try_cast(order_price AS DECIMAL(18, 2)) IS NULL, 'bad_amount', NULL),
        if(try_cast(sku_num AS INTEGER) IS NULL, 'bad_quantity', NULL)
    ] FROM order_detail
    UNION SELECT 'user_info', seq, arrival_ts, [
        if(id IS NULL, 'no_key', NULL),
        if(strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday, NULL, 'bad_birthday')
    ] FROM user_info
), dated AS (
    SELECT source, (arrival_ts AT TIME ZONE 'UTC')::DATE AS arrival_date, problems,
        count(*) OVER (PARTITION BY source, arrival_date) AS day_messages
    FROM judged
)
SELECT source, arrival_date, problem, count(*) AS messages, day_messages, problem IN ('no_key', 'bad_time') AS rejected
FROM dated, unnest(problems) AS found(problem) WHERE problem IS NOT NULL GROUP BY ALL
