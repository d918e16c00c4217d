SELECT log_date, h.log_hour, count(*) FILTER (l.log_hour = h.log_hour) AS launches,
    count(DISTINCT mid) FILTER (l.log_hour = h.log_hour) AS active_devices,
    count(DISTINCT mid) FILTER (l.log_hour <= h.log_hour) AS cumulative_devices
FROM launches l, (SELECT printf('%02d', range) AS log_hour FROM range(24)) h GROUP BY ALL
