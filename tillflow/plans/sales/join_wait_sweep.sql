WITH gaps AS (
    SELECT l.id, min(abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts))) / 1000000 AS gap
    FROM line_versions l LEFT JOIN order_versions o ON o.id = l.order_id GROUP BY ALL
)
SELECT wait_seconds, count(id) FILTER (gap <= wait_seconds) AS joined,
    count(id) FILTER (gap > wait_seconds) AS timed_out, count(id) FILTER (gap IS NULL) AS orphaned
FROM (VALUES (5), (60), (600), (3600), (86400)) waits(wait_seconds) LEFT JOIN gaps ON TRUE GROUP BY ALL
