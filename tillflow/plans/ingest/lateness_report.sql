WITH delays AS (
    SELECT 'startup_logs' AS source, ts, epoch_us(arrival_ts) // 1000 - ts AS delay FROM startup_logs
    UNION ALL SELECT 'event_logs', ts, epoch_us(arrival_ts) // 1000 - ts FROM event_logs
)
SELECT source, epoch_ms(ts)::DATE AS log_date, count(*) AS messages,
    count(*) FILTER (delay > 5000) AS over_5s, count(*) FILTER (delay > 600000) AS over_600s,
    count(*) FILTER (delay > 3600000) AS over_1h,
    count(*) FILTER (epoch_ms(ts + delay)::DATE > epoch_ms(ts)::DATE) AS after_midnight, max(delay) AS max_delay_ms
FROM delays GROUP BY ALL
