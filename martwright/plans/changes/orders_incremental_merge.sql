SELECT * EXCLUDE (op, changed_at)
FROM (
    SELECT * FROM shop_orders
    UNION ALL BY NAME
    SELECT * RENAME (order_id AS id, change_id AS last_change_id) FROM shop_order_changes
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'delete'
