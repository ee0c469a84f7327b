SELECT r.id AS return_id, r.shipment_id, r.reason, r.status, r.refund_amount, r.returned_at,
       s.order_id, s.warehouse_id, w.name AS warehouse_name, s.carrier_id, c.name AS carrier_name,
       o.user_id, o.country_iso, o.total_amount AS order_total,
       CAST(r.returned_at::DATE - s.delivered_at::DATE AS INT) AS days_to_return,
       CAST(r.processed_at::DATE - r.returned_at::DATE AS INT) AS days_to_process,
       CASE WHEN s.order_id IS NOT NULL THEN
           ifnull(sum(if(r.status = 'refunded', r.refund_amount, 0)) OVER so_far, 0)
       END::DECIMAL(18, 2) AS refunded_so_far,
       refunded_so_far > order_total AS over_refunded
FROM wms_returns AS r
LEFT JOIN wms_shipments AS s ON r.shipment_id = s.id
LEFT JOIN wms_warehouses AS w ON s.warehouse_id = w.id
LEFT JOIN wms_carriers AS c ON s.carrier_id = c.id
LEFT JOIN shop_orders AS o ON s.order_id = o.id
WINDOW so_far AS (PARTITION BY s.order_id ORDER BY r.returned_at NULLS LAST, r.id)
