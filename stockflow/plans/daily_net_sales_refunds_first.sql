WITH o AS (
    SELECT DISTINCT CAST(created_at - INTERVAL 4 HOUR AS DATE) AS local_order_date, id, cancelled_at, schema_src
    FROM shop_orders WHERE CAST(created_at - INTERVAL 4 HOUR AS DATE) >= DATE '2020-09-09'
), l AS (
    SELECT DISTINCT _sdc_source_key_id, variant_id, id, quantity FROM order_line_items WHERE variant_id IS NOT NULL
), r AS (
    SELECT line_item_id, sum(q) AS refunded FROM (
        SELECT line_item_id, id, max(quantity) AS q FROM refund_line_items GROUP BY ALL) GROUP BY ALL
)
SELECT o.local_order_date, o.schema_src, l.variant_id,
       CAST(sum(coalesce(l.quantity, 0)) - sum(coalesce(r.refunded, 0)) AS BIGINT) AS sku_sales_quantity
FROM o LEFT JOIN l ON o.id = l._sdc_source_key_id LEFT JOIN r ON l.id = r.line_item_id
WHERE o.cancelled_at IS NULL
GROUP BY ALL
