WITH localized AS (
    SELECT time_zone, mid, ts, epoch_ms(ts) AT TIME ZONE 'UTC' AT TIME ZONE time_zone AS wall_clock
    FROM launches, (VALUES ('Asia/Shanghai'), ('America/New_York')) AS zones(time_zone)
), firsts AS (
    SELECT time_zone, wall_clock::DATE AS log_date, mid, strftime(arg_min(wall_clock, ts), '%H') AS log_hour
    FROM localized GROUP BY ALL
)
SELECT time_zone, log_date, log_hour, count(*) AS devices FROM firsts GROUP BY ALL
