WITH RECURSIVE families AS (
    SELECT id, id AS root_id, 0 AS depth FROM current_orders
    WHERE parent_order_id IS NULL OR parent_order_id NOT IN (SELECT id FROM current_orders)
    UNION ALL
    SELECT o.id, root_id, depth + 1 FROM families f JOIN current_orders o ON o.parent_order_id = f.id
)
SELECT id AS order_id, root_id, depth,
    if(root_id IS NULL, NULL, coalesce(sum(total_amount) OVER (PARTITION BY root_id), 0))::DECIMAL(28, 2) AS family_amount,
    root_id IS NULL AS looped
FROM current_orders LEFT JOIN families USING (id)
