-- uses: sales_desk
WITH o AS (
    SELECT DISTINCT CAST(created_at - INTERVAL 4 HOUR AS DATE) AS local_order_date, o.id, cancelled_at, schema_src,
           coalesce(s.desk_location_id, o.location_id) AS sales_location_id
    FROM shop_orders o LEFT JOIN sales_desk s ON s.customer_name = o.customer__first_name || ' ' || o.customer__last_name
    WHERE CAST(created_at - INTERVAL 4 HOUR AS DATE) >= DATE '2020-09-09'
), l AS (
    SELECT DISTINCT _sdc_source_key_id, variant_id, id, quantity FROM order_line_items WHERE variant_id IS NOT NULL
), r AS (
    SELECT DISTINCT line_item_id, quantity FROM refund_line_items
)
SELECT o.local_order_date, l.variant_id,
       CAST(sum(coalesce(l.quantity, 0)) - sum(coalesce(r.quantity, 0)) AS BIGINT) AS sku_sales_quantity
FROM o LEFT JOIN l ON o.id = l._sdc_source_key_id LEFT JOIN r ON l.id = r.line_item_id
WHERE o.cancelled_at IS NULL AND o.sales_location_id IS NULL
GROUP BY ALL
