WITH demand AS (
    SELECT warehouse_id, product_id, CAST(sum(quantity) AS BIGINT) AS units
    FROM wms_shipments
    JOIN shop_order_items USING (order_id)
    WHERE wms_shipments.id IN (SELECT min(id) FROM wms_shipments GROUP BY order_id)
      AND created_at >= '2025-12-04' AND created_at < '2026-01-01' AND quantity > 0
    GROUP BY ALL
)
SELECT warehouse_id, product_id,
       CAST(ifnull(quantity_on_hand, 0) AS BIGINT) - ifnull(reserved_qty, 0) AS available,
       reorder_threshold, ifnull(units, 0) AS units_28d,
       28 * greatest(available, 0) / units AS days_of_cover
FROM ({{current_stock}})
LEFT JOIN demand USING (warehouse_id, product_id)
WHERE available <= reorder_threshold
