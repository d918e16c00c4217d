WITH counted AS (
    SELECT r.request_id, count(place) AS total,
        [
            count(*) FILTER (user_gender = 'M'), count(*) FILTER (user_gender = 'F'), count(*) FILTER (user_age < 20),
            count(*) FILTER (user_age BETWEEN 20 AND 29), count(*) FILTER (user_age >= 30)
        ] AS parts,
        list(order_detail_id ORDER BY place) FILTER ((place - 1) // r.page_size + 1 = r.startpage) AS page
    FROM search_requests r LEFT JOIN search_hits USING (request_id)
    WHERE r.startpage >= 1 AND r.page_size >= 1 GROUP BY r.request_id
), shared AS (
    SELECT *, [(2000 * part + total) // greatest(2 * total, 1) / 10 FOR part IN parts] AS pct FROM counted
)
SELECT request_id, total, pct[1] AS male_pct, pct[2] AS female_pct, pct[3] AS under_20_pct, pct[4] AS age_20_29_pct,
    pct[5] AS age_30_plus_pct, coalesce(page, []) AS detail
FROM shared
