SELECT mid || '_' || floor(window_end / 60000)::BIGINT AS alert_id, mid,
    list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids,
    list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
    list(evid ORDER BY e.ts, seq) AS events, window_end AS ts
FROM (SELECT *, (floor(ts / 5000)::BIGINT + 1) * 5000 AS window_end FROM device_events) e
GROUP BY mid, window_end HAVING len(uids) >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY window_end DESC) = 1
