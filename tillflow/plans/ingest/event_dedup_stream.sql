SELECT min(seq) AS seq, mid, uid, evid, itemid, ts
FROM event_logs GROUP BY mid, uid, appid, area, os, ch, type, evid, pgid, npgid, itemid, ts
