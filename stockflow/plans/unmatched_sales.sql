-- uses: daily_net_sales, daily_shop_stock
SELECT local_order_date, schema_src, count(*) AS lost_rows, CAST(sum(sku_sales_quantity) AS BIGINT) AS lost_units
FROM daily_net_sales n
WHERE variant_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM daily_shop_stock s WHERE s.date = n.local_order_date AND s.schema_src = n.schema_src AND s.variant_id = n.variant_id)
GROUP BY ALL
