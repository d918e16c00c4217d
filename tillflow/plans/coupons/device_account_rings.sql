WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.mid, b.mid AS other FROM device_links a JOIN device_links b USING (uid)
), reach AS (
    SELECT mid, mid AS origin FROM (SELECT mid FROM launches UNION SELECT mid FROM device_events)
    UNION
    SELECT other, origin FROM reach JOIN neighbours USING (mid) WHERE origin < other
), members AS (
    SELECT mid, min(origin) AS ring_id FROM reach GROUP BY mid
), sizes AS (
    SELECT ring_id, count(DISTINCT mid) AS ring_devices, count(DISTINCT uid) AS ring_accounts
    FROM members LEFT JOIN device_links USING (mid) GROUP BY ring_id
)
SELECT mid, ring_id, ring_devices, ring_accounts FROM members JOIN sizes USING (ring_id)
