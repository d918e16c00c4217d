SELECT log_date, mid, uid, appid, area, os, ch, type, vs, log_hour, ts FROM first_launches
