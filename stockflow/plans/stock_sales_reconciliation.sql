-- uses: daily_shop_stock, daily_net_sales
SELECT a.date, a.schema_src, a.variant_id, a.inventory_quantity - b.inventory_quantity AS stock_change,
       CAST(coalesce(n.sku_sales_quantity, 0) AS BIGINT) AS net_sales,
       a.inventory_quantity - b.inventory_quantity + coalesce(n.sku_sales_quantity, 0) AS implied_receipts
FROM daily_shop_stock a
JOIN daily_shop_stock b ON b.schema_src = a.schema_src AND b.variant_id = a.variant_id AND b.date = a.date - 1
LEFT JOIN daily_net_sales n ON n.local_order_date = a.date AND n.schema_src = a.schema_src AND n.variant_id = a.variant_id
WHERE a.schema_src IS NOT NULL AND a.variant_id IS NOT NULL
