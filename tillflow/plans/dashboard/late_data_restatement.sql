WITH days AS (
    SELECT dt, epoch_ms((dt + 1)::TIMESTAMP) AS close_ms
    FROM (SELECT log_date AS dt FROM launches UNION SELECT create_date FROM order_versions)
), orders_at_close AS (
    SELECT dt AS closed, create_date, total_amount FROM days JOIN order_versions ON epoch_us(arrival_ts) // 1000 < close_ms
    QUALIFY row_number() OVER (PARTITION BY dt, id ORDER BY seq DESC) = 1
), figures AS (
    SELECT dt,
        (SELECT count(DISTINCT mid) FROM launches WHERE log_date = dt AND epoch_us(arrival_ts) // 1000 < close_ms) AS dau_at_close,
        (SELECT count(DISTINCT mid) FROM launches WHERE log_date = dt) AS dau_final,
        (SELECT coalesce(sum(total_amount), 0)::DECIMAL(28, 2) FROM orders_at_close WHERE closed = dt AND create_date = dt)
            AS amount_at_close,
        (SELECT coalesce(sum(total_amount), 0)::DECIMAL(28, 2) FROM current_orders WHERE create_date = dt) AS amount_final
    FROM days
)
SELECT *, dau_at_close <> dau_final OR amount_at_close <> amount_final AS restated FROM figures
