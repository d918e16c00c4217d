WITH buyers AS (
    SELECT user_id, min(create_date) AS first_date, max(create_date) AS last_date,
        ((SELECT max(create_date) FROM current_orders) - max(create_date))::INTEGER AS recency_days,
        count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM current_orders WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT b.*, rank() OVER (ORDER BY amount DESC) AS spend_rank, user_level FROM buyers b LEFT JOIN current_users ON id = user_id
