SELECT o.id AS order_id, user_id, total_amount, mid, itemid, ts AS claim_ms, create_ms - ts AS wait_ms
FROM order_versions o JOIN event_logs e ON uid = user_id AND evid = 'coupon' AND ts BETWEEN create_ms - 600000 AND create_ms
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY o.seq DESC, ts DESC, e.seq DESC) = 1
