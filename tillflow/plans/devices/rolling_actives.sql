SELECT d.log_date, count(DISTINCT mid) FILTER (f.log_date = d.log_date) AS dau,
    count(DISTINCT mid) FILTER (f.log_date > d.log_date - 7) AS wau, count(DISTINCT mid) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT log_date FROM launches) d JOIN first_launches f ON f.log_date BETWEEN d.log_date - 29 AND d.log_date
GROUP BY d.log_date
