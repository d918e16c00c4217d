SELECT mid, min(log_date) AS first_date, first(ch ORDER BY ts, seq) AS first_ch,
    max(log_date) AS last_date, last(vs ORDER BY ts, seq) AS last_vs, count(DISTINCT log_date) AS active_days
FROM launches GROUP BY mid
