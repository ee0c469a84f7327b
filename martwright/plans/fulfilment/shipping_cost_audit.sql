WITH priced AS (
    SELECT *, total_cost - round(base_cost + CAST(per_kg_cost AS DECIMAL(24, 2)) * weight_kg, 2)
                  AS excess
    FROM wms_shipments
    LEFT JOIN wms_carriers ON carrier_id = wms_carriers.id
)
SELECT carrier_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS shipments,
       count(*) - count(excess) AS unchecked, count(*) FILTER (excess > 0) AS overcharged,
       count(*) FILTER (excess < 0) AS undercharged,
       CAST(sum(greatest(excess, 0)) AS DECIMAL(18, 2)) AS overcharge,
       CAST(sum(greatest(-excess, 0)) AS DECIMAL(18, 2)) AS undercharge
FROM priced
GROUP BY ALL
