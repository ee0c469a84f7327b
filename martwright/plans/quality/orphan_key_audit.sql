WITH links(link, parent, child_values) AS (
    SELECT 'shop_cities.country_iso', 'country', list(country_iso) FROM shop_cities
    UNION ALL SELECT 'shop_orders.country_iso', 'country', list(country_iso) FROM shop_orders
    UNION ALL SELECT 'shop_orders.user_id', 'user', list(user_id) FROM shop_orders
    UNION ALL SELECT 'shop_orders.city_id', 'city', list(city_id) FROM shop_orders
    UNION ALL SELECT 'shop_order_items.order_id', 'order', list(order_id) FROM shop_order_items
    UNION ALL SELECT 'shop_order_items.product_id', 'item', list(product_id) FROM shop_order_items
    UNION ALL SELECT 'wms_warehouses.country_iso', 'country', list(country_iso) FROM wms_warehouses
    UNION ALL SELECT 'wms_shipments.order_id', 'order', list(order_id) FROM wms_shipments
    UNION ALL SELECT 'wms_shipments.warehouse_id', 'depot', list(warehouse_id) FROM wms_shipments
    UNION ALL SELECT 'wms_shipments.carrier_id', 'carrier', list(carrier_id) FROM wms_shipments
    UNION ALL SELECT 'wms_inventory.warehouse_id', 'depot', list(warehouse_id) FROM wms_inventory
    UNION ALL SELECT 'wms_inventory.product_id', 'item', list(product_id) FROM wms_inventory
    UNION ALL SELECT 'wms_returns.shipment_id', 'shipment', list(shipment_id) FROM wms_returns
), parents(parent, value) AS (
    SELECT 'country', iso_code FROM shop_countries
    UNION ALL SELECT 'user', id FROM shop_users
    UNION ALL SELECT 'city', id FROM shop_cities
    UNION ALL SELECT 'order', id FROM shop_orders
    UNION ALL SELECT 'item', id FROM shop_products
    UNION ALL SELECT 'depot', id FROM wms_warehouses
    UNION ALL SELECT 'carrier', id FROM wms_carriers
    UNION ALL SELECT 'shipment', id FROM wms_shipments
), children AS (
    SELECT link, parent, value, matches
    FROM (SELECT link, parent, unnest(child_values) AS value FROM links)
    LEFT JOIN (SELECT *, count(*) AS matches FROM parents GROUP BY ALL) USING (parent, value)
)
SELECT link, count(children.parent) AS child_rows, child_rows - count(value) AS null_rows,
       count(value) FILTER (matches IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (matches IS NULL) AS orphan_keys,
       count(*) FILTER (matches > 1) AS ambiguous_rows
FROM links
LEFT JOIN children USING (link)
GROUP BY link
