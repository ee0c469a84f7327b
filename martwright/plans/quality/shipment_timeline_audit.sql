WITH scanned AS (
    SELECT *, [created_at, picked_at, packed_at, shipped_at, delivered_at] AS scans,
           [scan FOR scan IN scans IF scan IS NOT NULL] AS taken,
           count(*) OVER (PARTITION BY carrier_id, tracking_number) AS uses
    FROM wms_shipments
)
SELECT id AS shipment_id, warehouse_id, taken <> list_sort(taken) AS out_of_sequence,
       taken IS DISTINCT FROM scans[1:len(taken)] AS skipped_scan,
       uses > 1 AND carrier_id IS NOT NULL AND ifnull(tracking_number, '') <> '' AS tracking_reused
FROM scanned
WHERE out_of_sequence OR skipped_scan OR tracking_reused
