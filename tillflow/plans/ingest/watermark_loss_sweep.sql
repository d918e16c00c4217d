WITH logs AS (
    SELECT 'startup_logs' AS source, arrival_ts, ts FROM startup_logs
    UNION ALL SELECT 'event_logs', arrival_ts, ts FROM event_logs
), timed AS (
    SELECT source, ts, max(ts) OVER (
        PARTITION BY source ORDER BY floor(epoch_us(arrival_ts) / 5000000)::BIGINT
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM logs
)
SELECT source, wait_seconds, count(*) FILTER (ts <= reached - wait_seconds * 1000) AS too_late, count(*) AS messages,
    too_late / messages AS lost_share
FROM timed, (VALUES (5), (60), (600), (3600), (86400)) AS waits(wait_seconds) GROUP BY source, wait_seconds
