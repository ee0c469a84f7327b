SELECT id AS shipment_id, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6 AS actual_hours
FROM wms_shipments
WHERE delivered_at >= shipped_at AND shipped_at >= '2025-10-01'
