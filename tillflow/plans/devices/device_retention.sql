WITH cohorts AS (SELECT mid, min(log_date) AS cohort_date FROM launches GROUP BY mid)
SELECT cohort_date, day_offset, count(*) AS cohort_size, count(f.mid) AS retained, count(f.mid) / count(*) AS retention
FROM cohorts c
JOIN (SELECT range::INTEGER AS day_offset FROM range(31)) ON cohort_date + day_offset <= (SELECT max(log_date) FROM launches)
LEFT JOIN first_launches f ON f.mid = c.mid AND f.log_date = cohort_date + day_offset
GROUP BY ALL
