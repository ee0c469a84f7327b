WITH lanes AS (
    SELECT carrier_id, destination_country, count(*) AS shipments,
           list_sort(list((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6)) AS transits
    FROM wms_shipments
    WHERE delivered_at >= shipped_at
    GROUP BY ALL
)
SELECT carrier_id, destination_country, service_level, shipments, list_avg(transits) AS mean_hours,
       transits[(50 * shipments + 99) // 100] AS p50_hours,
       transits[(90 * shipments + 99) // 100] AS p90_hours,
       transits[(99 * shipments + 99) // 100] AS p99_hours
FROM lanes
LEFT JOIN wms_carriers ON carrier_id = id
