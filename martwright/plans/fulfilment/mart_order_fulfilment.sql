SELECT orders.id AS order_id, orders.status, total_amount, count(parcels.id) AS shipments,
       CAST(ifnull(sum(total_cost), 0) AS DECIMAL(18, 2)) AS shipping_cost,
       min(shipped_at) AS first_shipped_at,
       if(bool_and(delivered_at IS NOT NULL), max(delivered_at), NULL) AS completed_at,
       ifnull(back.return_count, 0) AS return_count,
       CAST(ifnull(back.refunded, 0) AS DECIMAL(18, 2)) AS refunded,
       CAST(total_amount - shipping_cost - ifnull(back.refunded, 0) AS DECIMAL(18, 2)) AS net_amount
FROM shop_orders AS orders
LEFT JOIN wms_shipments AS parcels ON parcels.order_id = orders.id
LEFT JOIN ({{returns_per_order}}) AS back ON back.order_id = orders.id
GROUP BY orders.id, orders.status, total_amount, back.return_count, back.refunded
