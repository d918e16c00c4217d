WITH marked AS (
    SELECT *, coalesce(window_end - lag(window_end) OVER (PARTITION BY mid ORDER BY window_end) > 300000, TRUE) AS opens
    FROM alerting_windows
), episodes AS (
    SELECT mid, min(window_end) - 300000 AS start_ms, max(window_end) AS end_ms, count(*) AS windows
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY mid ORDER BY window_end) AS episode FROM marked)
    GROUP BY mid, episode
)
SELECT mid, start_ms, end_ms, windows, count(*) AS claims, count(DISTINCT uid) AS accounts
FROM episodes JOIN device_events USING (mid) WHERE evid = 'coupon' AND ts >= start_ms AND ts < end_ms GROUP BY ALL
