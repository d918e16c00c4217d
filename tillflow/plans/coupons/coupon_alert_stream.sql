WITH kept AS (SELECT mid, max(window_end) AS window_end FROM alerting_windows GROUP BY mid, floor(window_end / 60000))
SELECT mid || '_' || floor(window_end / 60000)::BIGINT AS alert_id, mid,
    list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids,
    list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
    list(evid ORDER BY e.ts, seq) AS events, window_end AS ts
FROM windowed_events e JOIN kept USING (mid, window_end) GROUP BY mid, window_end
