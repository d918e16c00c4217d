WITH frequencies AS (
    SELECT order_detail_id, token, count(*) AS f, count(*) OVER (PARTITION BY token) AS holders
    FROM (SELECT order_detail_id, unnest(tokens) AS token FROM current_sales) GROUP BY order_detail_id, token
), corpus AS (
    SELECT count(*) AS lines, avg(len(tokens)) AS mean_length FROM current_sales WHERE len(tokens) > 0
), scored AS (
    SELECT request_id, order_detail_id,
        sum(ln(1 + (lines - holders + 0.5) / (holders + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length)))
            AS score
    FROM search_hits JOIN frequencies USING (order_detail_id), corpus WHERE list_contains(terms, token) GROUP BY ALL
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, order_detail_id))::INTEGER AS place,
    order_detail_id, score
FROM scored QUALIFY place <= 10
