WITH watermarks AS (
    SELECT arrival_ts::DATE AS day,
        max(max(ts)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS watermark
    FROM device_events GROUP BY day
)
SELECT mid || '_' || floor(window_end / 60000)::BIGINT AS alert_id, mid,
    list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids,
    list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
    list(evid ORDER BY e.ts, seq) AS events, window_end AS ts
FROM windowed_events e JOIN watermarks ON day = arrival_ts::DATE
WHERE coalesce(window_end > watermark, true) AND window_end <= (SELECT max(ts) - 600000 FROM device_events)
GROUP BY mid, window_end HAVING len(uids) >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY window_end DESC) = 1
