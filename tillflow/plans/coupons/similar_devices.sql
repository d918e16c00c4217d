WITH sized AS (SELECT *, count(*) OVER (PARTITION BY mid) AS accounts FROM device_links QUALIFY accounts >= 3)
SELECT a.mid AS mid_a, b.mid AS mid_b, count(*) AS shared_accounts, count(*) / (a.accounts + b.accounts - count(*)) AS similarity
FROM sized a JOIN sized b ON a.uid = b.uid AND a.mid < b.mid
GROUP BY a.mid, b.mid, a.accounts, b.accounts HAVING similarity >= 0.5
