-- Sold and refunded units per joined line of uncancelled orders since 2020-09-09.
WITH o AS (
    SELECT DISTINCT CAST(created_at - INTERVAL 4 HOUR AS DATE) AS local_order_date, id, cancelled_at, schema_src
    FROM shop_orders WHERE CAST(created_at - INTERVAL 4 HOUR AS DATE) >= DATE '2020-09-09'
), l AS (
    SELECT DISTINCT _sdc_source_key_id, variant_id, id, quantity FROM order_line_items WHERE variant_id IS NOT NULL
), r AS (
    SELECT DISTINCT line_item_id, quantity FROM refund_line_items
)
SELECT o.local_order_date, o.schema_src, o.cancelled_at IS NOT NULL AS is_cancelled, l.variant_id,
       CAST(coalesce(l.quantity, 0) AS BIGINT) AS sales_quantity, CAST(coalesce(r.quantity, 0) AS BIGINT) AS refund_quantity
FROM o LEFT JOIN l ON o.id = l._sdc_source_key_id LEFT JOIN r ON l.id = r.line_item_id
WHERE o.cancelled_at IS NULL
