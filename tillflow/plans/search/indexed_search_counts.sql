WITH touched AS (
    SELECT request_id, sku_id, len(terms) - len(list_intersect(terms, tokens)) AS lacking
    FROM searches JOIN current_sales USING (dt) WHERE list_has_any(tokens, terms)
)
SELECT request_id, count(*) FILTER (lacking = 0) AS hits, count(DISTINCT sku_id) FILTER (lacking = 0) AS item_count,
    count(*) FILTER (lacking = 1) AS near_misses
FROM search_requests LEFT JOIN touched USING (request_id) GROUP BY request_id
