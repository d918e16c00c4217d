SELECT dt, token, count(DISTINCT order_detail_id) AS sale_count, count(*) AS occurrences, count(DISTINCT sku_id) AS item_count
FROM (SELECT *, unnest(tokens) AS token FROM current_sales) GROUP BY ALL
