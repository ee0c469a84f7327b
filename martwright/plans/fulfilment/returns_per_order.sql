SELECT order_id, count(*) AS return_count,
       ifnull(sum(refund_amount) FILTER (wms_returns.status = 'refunded'), 0) AS refunded
FROM wms_returns
JOIN wms_shipments ON shipment_id = wms_shipments.id
GROUP BY order_id
