WITH rules AS (
    SELECT * FROM (VALUES (60), (300), (900)) lengths(window_seconds), (VALUES (2), (3), (5)) thresholds(min_accounts)
), windowed AS (
    SELECT window_seconds, mid, uid, evid, floor(ts / 10000)::BIGINT - unnest(range(window_seconds // 10)) AS opening
    FROM device_events, (SELECT DISTINCT window_seconds FROM rules) WHERE evid IN ('coupon', 'clickItem')
), unviewed AS (
    SELECT window_seconds, mid, opening, count(DISTINCT uid) AS accounts FROM windowed GROUP BY ALL HAVING bool_and(evid = 'coupon')
), flags AS (
    SELECT DISTINCT window_seconds, min_accounts, mid FROM unviewed JOIN rules USING (window_seconds) WHERE accounts >= min_accounts
)
SELECT window_seconds, min_accounts, count(mid) AS flagged, count(*) FILTER (is_abuse) AS confirmed,
    count(*) FILTER (NOT is_abuse) AS cleared, (SELECT count(*) FROM verdicts WHERE is_abuse) - confirmed AS missed
FROM rules LEFT JOIN flags USING (window_seconds, min_accounts) LEFT JOIN verdicts USING (mid)
GROUP BY window_seconds, min_accounts
