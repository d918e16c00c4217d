WITH pairs AS (
    SELECT o.seq AS order_seq, l.seq AS line_seq FROM line_versions l JOIN order_versions o
        ON o.id = l.order_id AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000
)
SELECT 'order' AS side, seq, id AS row_id, id AS order_id, arrival_ts FROM order_versions ANTI JOIN pairs ON seq = order_seq
UNION SELECT 'line', seq, id, order_id, arrival_ts FROM line_versions ANTI JOIN pairs ON seq = line_seq
