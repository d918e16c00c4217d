WITH cutter AS (
    SELECT concat_ws('|', string_agg(word, '|' ORDER BY length(word) DESC), '\p{Han}') AS pattern
    FROM search_words WHERE regexp_full_match(word, '\p{Han}+')
)
SELECT r.request_id, count(place) AS char_hits,
    count(place) FILTER (list_has_all(regexp_extract_all(sku_name, pattern), regexp_extract_all(r.keyword, pattern))) AS word_hits
FROM search_requests r LEFT JOIN search_hits USING (request_id), cutter GROUP BY ALL
