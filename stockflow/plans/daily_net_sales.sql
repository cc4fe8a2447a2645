-- uses: sales_lines
-- Net units per order day, shop and variant.
SELECT local_order_date, schema_src, variant_id, CAST(sum(sales_quantity) - sum(refund_quantity) AS BIGINT) AS sku_sales_quantity
FROM sales_lines GROUP BY ALL
