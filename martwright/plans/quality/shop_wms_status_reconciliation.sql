WITH wms AS (
    SELECT order_id, status AS wms_status, count(*) OVER (PARTITION BY order_id) AS parcels
    FROM wms_shipments
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY created_at DESC NULLS LAST, id DESC
    )
)
SELECT if(order_id IS NULL, 'shop_only', if(id IS NULL, 'wms_only', 'both')) AS found_in,
       status AS shop_status, wms_status, count(*) AS orders,
       CAST(ifnull(sum(parcels), 0) AS BIGINT) AS shipments,
       CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS order_value
FROM shop_orders
FULL JOIN wms ON order_id = id
GROUP BY ALL
