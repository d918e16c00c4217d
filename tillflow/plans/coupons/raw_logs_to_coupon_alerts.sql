WITH windowed AS (
    SELECT body ->> 'mid' AS mid, body ->> 'uid' AS uid, body ->> 'evid' AS evid,
        (ts // 10000 + unnest(range(1, 31))) * 10000 AS window_end
    FROM log_lines WHERE (body ->> 'mid') IS NOT NULL AND (body ->> 'type') IS DISTINCT FROM 'startup'
)
SELECT mid || '_' || window_end // 60000 AS alert_id, mid,
    list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids, count(*) AS event_count, window_end AS ts
FROM windowed GROUP BY mid, window_end HAVING len(uids) >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY window_end DESC) = 1
