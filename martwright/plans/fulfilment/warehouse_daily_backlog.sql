WITH parcels AS (
    SELECT * FROM wms_shipments
    WHERE warehouse_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
      AND ifnull(shipped_at, created_at) >= created_at
), scans(warehouse_id, instant, arrives, leaves) AS (
    SELECT warehouse_id, created_at, 1, 0 FROM parcels
    UNION ALL SELECT warehouse_id, shipped_at, 0, 1 FROM parcels WHERE shipped_at IS NOT NULL
), with_midnights AS (
    SELECT * FROM scans
    UNION ALL SELECT warehouse_id, date_trunc('day', instant), 0, 0 FROM scans
), levels AS (
    SELECT *, sum(arrives - leaves) OVER (PARTITION BY warehouse_id ORDER BY instant) AS waiting
    FROM with_midnights
)
SELECT warehouse_id, CAST(instant AS DATE) AS backlog_date, CAST(sum(arrives) AS BIGINT) AS created,
       CAST(sum(leaves) AS BIGINT) AS shipped, CAST(arg_max(waiting, instant) AS BIGINT) AS backlog,
       CAST(max(waiting) AS BIGINT) AS peak_backlog
FROM levels
GROUP BY ALL
