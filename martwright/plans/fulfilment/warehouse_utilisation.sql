WITH held AS (
    SELECT stock.*, price, NOT EXISTS (
               SELECT 1 FROM ({{delivered_lines}}) AS sold
               WHERE sold.product_id = stock.product_id AND ordered_at >= '2025-10-01'
           ) AS idle
    FROM ({{current_stock}}) AS stock
    LEFT JOIN (SELECT id, price FROM shop_products) ON product_id = id
    WHERE quantity_on_hand > 0
)
SELECT id AS warehouse_id, count(product_id) AS products,
       CAST(ifnull(sum(quantity_on_hand), 0) AS BIGINT) AS units,
       CAST(ifnull(sum(quantity_on_hand * price), 0) AS DECIMAL(18, 2)) AS stock_value,
       CAST(ifnull(sum(quantity_on_hand) FILTER (idle), 0) AS BIGINT) AS idle_units,
       if(capacity_units > 0, units / capacity_units, NULL) AS utilisation
FROM wms_warehouses
LEFT JOIN held ON held.warehouse_id = id
GROUP BY id, capacity_units
