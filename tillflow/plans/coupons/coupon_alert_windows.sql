SELECT mid, window_end, count(DISTINCT uid) FILTER (evid = 'coupon') AS accounts,
    count(DISTINCT itemid) FILTER (evid = 'coupon') AS item_count,
    count(*) FILTER (evid = 'coupon') AS claims, count(*) AS event_count
FROM windowed_events JOIN alerting_windows USING (mid, window_end) GROUP BY ALL
