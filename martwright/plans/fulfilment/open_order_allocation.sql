WITH supply AS (
    SELECT product_id,
           sum(greatest(CAST(ifnull(quantity_on_hand, 0) AS BIGINT) - ifnull(reserved_qty, 0), 0))
               AS free
    FROM ({{current_stock}})
    GROUP BY ALL
)
SELECT items.id AS order_item_id, order_id, product_id, quantity,
       CAST(greatest(0, least(quantity, ifnull(free, 0) + quantity - sum(quantity) OVER queue))
            AS INTEGER) AS allocated,
       quantity - allocated AS shortfall
FROM shop_order_items AS items
JOIN shop_orders ON order_id = shop_orders.id
LEFT JOIN supply USING (product_id)
WHERE status IN ('pending', 'paid') AND product_id IS NOT NULL AND quantity > 0
WINDOW queue AS (PARTITION BY product_id ORDER BY created_at NULLS LAST, order_id, items.id)
