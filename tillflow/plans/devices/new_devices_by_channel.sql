WITH debuts AS (SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1)
SELECT d.log_date AS first_date, d.ch, count(*) AS new_devices, count(n.mid) AS returned_next_day
FROM debuts d LEFT JOIN first_launches n ON n.mid = d.mid AND n.log_date = d.log_date + 1 GROUP BY ALL
