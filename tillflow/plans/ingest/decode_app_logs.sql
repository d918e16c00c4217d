SELECT seq, CASE WHEN (body ->> 'type') = 'startup' THEN 'startup' ELSE 'event' END AS kind,
    body ->> 'mid' AS mid, body ->> 'uid' AS uid, body ->> 'appid' AS appid, body ->> 'area' AS area,
    body ->> 'os' AS os, body ->> 'ch' AS ch, body ->> 'type' AS type,
    CASE WHEN kind = 'startup' THEN body ->> 'vs' END AS vs,
    CASE WHEN kind = 'event' THEN body ->> 'evid' END AS evid,
    CASE WHEN kind = 'event' THEN body ->> 'pgid' END AS pgid,
    CASE WHEN kind = 'event' THEN body ->> 'npgid' END AS npgid,
    CASE WHEN kind = 'event' THEN body ->> 'itemid' END AS itemid,
    ts, epoch_ms(ts)::DATE AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
FROM log_lines WHERE (body ->> 'mid') IS NOT NULL
