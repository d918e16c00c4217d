SELECT pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share,
    (row_number() OVER (PARTITION BY pgid ORDER BY count(*) DESC, npgid))::INTEGER AS place
FROM event_logs WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY pgid, npgid
