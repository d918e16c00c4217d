WITH firsts AS (
    SELECT epoch_ms(ts)::DATE AS log_date, body ->> 'mid' AS mid, strftime(epoch_ms(min(ts)), '%H') AS log_hour
    FROM log_lines WHERE (body ->> 'type') = 'startup' AND (body ->> 'mid') IS NOT NULL GROUP BY ALL
)
SELECT log_date, log_hour, count(*) AS devices, (sum(count(*)) OVER (PARTITION BY log_date))::BIGINT AS day_devices
FROM firsts GROUP BY log_date, log_hour
