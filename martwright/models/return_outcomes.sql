SELECT id AS shipment_id,
       EXISTS (SELECT 1 FROM wms_returns WHERE wms_returns.shipment_id = parcel.id) AS returned
FROM wms_shipments AS parcel
WHERE delivered_at >= '2025-07-01' AND delivered_at < '2025-12-01'
