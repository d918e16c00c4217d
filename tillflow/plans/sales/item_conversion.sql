WITH actions AS (
    SELECT itemid AS item_id, count(*) FILTER (evid = 'clickItem') AS views, count(*) FILTER (evid = 'addCart') AS carts,
        count(*) FILTER (evid = 'coupon') AS coupons, count(DISTINCT uid) FILTER (evid = 'clickItem') AS viewers
    FROM event_logs WHERE itemid IS NOT NULL GROUP BY ALL
), purchases AS (
    SELECT sku_id AS item_id, count(*) AS sale_count, count(DISTINCT user_id) AS buyers,
        count(DISTINCT user_id) FILTER (
            EXISTS (FROM event_logs WHERE evid = 'clickItem' AND itemid = sku_id AND uid = user_id AND ts <= create_ms)
        ) AS converted
    FROM current_sales WHERE sku_id IS NOT NULL GROUP BY sku_id
)
SELECT item_id, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(coupons, 0) AS coupons,
    coalesce(sale_count, 0) AS sale_count, coalesce(buyers, 0) AS buyers, coalesce(viewers, 0) AS viewers,
    coalesce(converted, 0) AS converted
FROM actions FULL JOIN purchases USING (item_id)
