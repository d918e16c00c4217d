WITH stored AS (
    SELECT * FROM order_versions WHERE arrival_ts < TIMESTAMPTZ '2024-03-01 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, o.seq, o.create_date, o.total_amount,
    CASE
        WHEN s.seq IS NULL THEN 'inserted' WHEN s.seq = o.seq THEN 'kept'
        WHEN s.create_date <> o.create_date THEN 'moved' ELSE 'replaced'
    END AS outcome
FROM current_orders o LEFT JOIN stored s USING (id)
