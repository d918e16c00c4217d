SELECT log_date, mid, (arrival_ts AT TIME ZONE 'UTC')::DATE AS load_date, seq, ts, uid, log_hour
FROM launches QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY load_date, ts, seq) = 1
