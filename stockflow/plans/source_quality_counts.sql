SELECT 'inventory_levels' AS table_name, (SELECT count(*) FROM inventory_levels) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_levels)) AS distinct_rows, (SELECT count(*) FROM inventory_levels WHERE updated_at IS NULL) AS null_first_column
UNION ALL SELECT 'product_variants', (SELECT count(*) FROM product_variants), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_variants)), (SELECT count(*) FROM product_variants WHERE _sdc_source_key_id IS NULL)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), (SELECT count(*) FROM products WHERE id IS NULL)
UNION ALL SELECT 'locations', (SELECT count(*) FROM locations), (SELECT count(*) FROM (SELECT DISTINCT * FROM locations)), (SELECT count(*) FROM locations WHERE id IS NULL)
UNION ALL SELECT 'wrong_inventory_records', (SELECT count(*) FROM wrong_inventory_records), (SELECT count(*) FROM (SELECT DISTINCT * FROM wrong_inventory_records)), (SELECT count(*) FROM wrong_inventory_records WHERE inventory_location IS NULL)
UNION ALL SELECT 'inventory_backfill', (SELECT count(*) FROM inventory_backfill), (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_backfill)), (SELECT count(*) FROM inventory_backfill WHERE inventory_update_utc_timestamp IS NULL)
UNION ALL SELECT 'calendar_dates', (SELECT count(*) FROM calendar_dates), (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar_dates)), (SELECT count(*) FROM calendar_dates WHERE date IS NULL)
UNION ALL SELECT 'catalog_loads', (SELECT count(*) FROM catalog_loads), (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_loads)), (SELECT count(*) FROM catalog_loads WHERE load_date IS NULL)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)), (SELECT count(*) FROM shop_orders WHERE id IS NULL)
UNION ALL SELECT 'order_line_items', (SELECT count(*) FROM order_line_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line_items)), (SELECT count(*) FROM order_line_items WHERE _sdc_source_key_id IS NULL)
UNION ALL SELECT 'refund_line_items', (SELECT count(*) FROM refund_line_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM refund_line_items)), (SELECT count(*) FROM refund_line_items WHERE _sdc_source_key_id IS NULL)
