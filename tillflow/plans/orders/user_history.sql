WITH starts AS (
    SELECT * FROM (SELECT DISTINCT *, to_json([user_level, gender, birthday]) AS profile FROM user_info WHERE id IS NOT NULL)
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY arrival_ts, seq)
)
SELECT id, (row_number() OVER by_arrival)::INTEGER AS version, user_level, gender, birthday,
    arrival_ts AS valid_from, lead(arrival_ts) OVER by_arrival AS valid_to
FROM starts WINDOW by_arrival AS (PARTITION BY id ORDER BY arrival_ts, seq)
