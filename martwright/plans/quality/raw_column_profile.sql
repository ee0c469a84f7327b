WITH cells AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (
        SELECT * REPLACE (if(order_lat = 0, 0, order_lat) AS order_lat,
                          if(order_lon = 0, 0, order_lon) AS order_lon)
        FROM shop_orders
    )) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_order_items', *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'wms_shipments', *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM wms_shipments) ON COLUMNS(*))
), frequencies AS (
    SELECT table_name, name AS column_name, value, count(*) AS n FROM cells GROUP BY ALL
), listed(table_name, column_name, row_count) AS (
    SELECT 'shop_orders', column_name, (SELECT count(*) FROM shop_orders)
    FROM (DESCRIBE shop_orders)
    UNION ALL
    SELECT 'shop_order_items', column_name, (SELECT count(*) FROM shop_order_items)
    FROM (DESCRIBE shop_order_items)
    UNION ALL
    SELECT 'wms_shipments', column_name, (SELECT count(*) FROM wms_shipments)
    FROM (DESCRIBE wms_shipments)
)
SELECT table_name, column_name, row_count,
       CAST(row_count - ifnull(sum(n), 0) AS BIGINT) AS null_count, count(n) AS distinct_count,
       ifnull(max(n), 0) AS top_count
FROM listed
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
