WITH banded AS (
    SELECT dt, user_gender,
        CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age < 30 THEN '20_29' WHEN user_age >= 30 THEN '30_plus' END AS band
    FROM current_sales
)
SELECT dt, stat, segment, count(*) FILTER (segment = if(stat = 'age', band, user_gender)) AS sale_count,
    count(*) AS total, (2000 * sale_count + total) // (2 * total) / 10 AS pct
FROM banded, (
    VALUES ('gender', 'M'), ('gender', 'F'), ('age', 'under_20'), ('age', '20_29'), ('age', '30_plus')
) segments(stat, segment)
GROUP BY dt, stat, segment
