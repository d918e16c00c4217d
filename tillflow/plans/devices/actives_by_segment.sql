SELECT log_date, grouping(area, os, ch, vs)::INTEGER AS rolled_up, area, os, ch, vs, count(*) AS devices
FROM first_launches GROUP BY log_date, CUBE (area, os, ch, vs)
