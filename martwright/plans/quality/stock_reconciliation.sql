WITH wms AS (
    SELECT product_id AS stocked_id, CAST(sum(ifnull(quantity_on_hand, 0)) AS BIGINT) AS wms_stock
    FROM ({{current_stock}})
    GROUP BY ALL
)
SELECT ifnull(id, stocked_id) AS product_id,
       if(stocked_id IS NULL, 'shop_only', if(id IS NULL, 'wms_only', 'both')) AS found_in,
       CAST(stock AS BIGINT) AS shop_stock, wms_stock,
       ifnull(wms_stock, 0) - ifnull(stock, 0) AS difference
FROM shop_products
FULL JOIN wms ON stocked_id = id
WHERE difference <> 0
