WITH activity AS (
    SELECT mid, uid, ts, NULL AS evid, TRUE AS is_launch FROM launches
    UNION ALL SELECT mid, uid, ts, evid, FALSE FROM device_events
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000, TRUE) AS opens FROM activity
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM marked
)
SELECT mid, min(ts) AS start_ms, max(ts) AS end_ms, count(*) FILTER (is_launch) AS launches,
    count(*) FILTER (NOT is_launch) AS event_count, count(*) FILTER (evid = 'coupon') AS claims,
    count(DISTINCT uid) AS accounts
FROM numbered GROUP BY mid, visit
