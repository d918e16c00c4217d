WITH counted AS (
    SELECT epoch_ms(ts)::DATE AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour, itemid,
        count(DISTINCT uid) AS accounts, count(*) AS claims
    FROM event_logs WHERE evid = 'coupon' AND itemid IS NOT NULL GROUP BY ALL
)
SELECT log_date, log_hour,
    (row_number() OVER (PARTITION BY log_date, log_hour ORDER BY accounts DESC, claims DESC, itemid))::INTEGER AS place,
    itemid, accounts, claims
FROM counted QUALIFY place <= 5
