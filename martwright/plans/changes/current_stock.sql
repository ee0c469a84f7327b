SELECT warehouse_id, product_id, id AS inventory_id, quantity_on_hand, reserved_qty,
       reorder_threshold, updated_at
FROM wms_inventory
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY warehouse_id, product_id ORDER BY updated_at DESC NULLS LAST, id DESC
)
