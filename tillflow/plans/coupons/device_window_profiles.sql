SELECT mid, (floor(ts / 300000)::BIGINT + 1) * 300000 AS window_end,
    list_sort(list_distinct(list(if(evid = 'coupon', uid, NULL)))) AS uids,
    list_sort(list_distinct(list(if(evid = 'coupon', itemid, NULL)))) AS item_ids,
    list(evid ORDER BY ts, seq) AS events, count(*) FILTER (evid = 'clickItem') > 0 AS viewed
FROM device_events GROUP BY ALL
