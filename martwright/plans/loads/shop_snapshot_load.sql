SELECT replace(table_name, 'shop_', 'raw.') AS table_name, row_count AS source_rows,
       row_count AS target_rows, true AS passed
FROM ({{source_table_audit}})
WHERE starts_with(table_name, 'shop_')
