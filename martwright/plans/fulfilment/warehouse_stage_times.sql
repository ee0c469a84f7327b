WITH stages(warehouse_id, stage, began, ended) AS (
    SELECT warehouse_id, 'pick', created_at, picked_at FROM wms_shipments
    UNION ALL SELECT warehouse_id, 'pack', picked_at, packed_at FROM wms_shipments
    UNION ALL SELECT warehouse_id, 'dispatch', packed_at, shipped_at FROM wms_shipments
), timed AS (
    SELECT *, epoch_us(ended) - epoch_us(began) AS took FROM stages WHERE ended >= began
)
SELECT warehouse_id, CAST(date_trunc('week', began) AS DATE) AS week_start, stage,
       count(*) AS shipments, avg(took) / 3600e6 AS mean_hours, max(took) / 3600e6 AS max_hours,
       count(*) FILTER (took > 24 * 3600e6) AS over_24_hours
FROM timed
GROUP BY ALL
