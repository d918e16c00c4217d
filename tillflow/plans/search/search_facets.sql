SELECT request_id, 'gender' AS facet,
    (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, user_gender))::INTEGER AS place,
    user_gender AS term, count(*) AS hits
FROM (SELECT request_id, user_gender FROM search_hits WHERE user_gender IS NOT NULL)
GROUP BY request_id, user_gender QUALIFY place <= 2
UNION ALL
SELECT request_id, 'age', (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, user_age))::INTEGER AS place,
    user_age::VARCHAR, count(*)
FROM (SELECT request_id, user_age FROM search_hits WHERE user_age IS NOT NULL)
GROUP BY request_id, user_age QUALIFY place <= 120
