SELECT table_name, row_count IS NOT NULL AS present, row_count
FROM (VALUES
    ('shop_countries', (SELECT count(*) FROM shop_countries)),
    ('shop_cities', (SELECT count(*) FROM shop_cities)),
    ('shop_users', (SELECT count(*) FROM shop_users)),
    ('shop_products', (SELECT count(*) FROM shop_products)),
    ('shop_orders', (SELECT count(*) FROM shop_orders)),
    ('shop_order_items', (SELECT count(*) FROM shop_order_items)),
    ('wms_carriers', (SELECT count(*) FROM wms_carriers)),
    ('wms_warehouses', (SELECT count(*) FROM wms_warehouses)),
    ('wms_shipments', (SELECT count(*) FROM wms_shipments)),
    ('wms_inventory', (SELECT count(*) FROM wms_inventory)),
    ('wms_returns', (SELECT count(*) FROM wms_returns)),
    ('wms_shipment_items', NULL),
    ('wms_stock_movements', NULL)
) AS counts(table_name, row_count)
