-- uses: daily_inventory, sales_desk
WITH stock AS (
    SELECT date, location_id, variant_id, CAST(sum(inventory_quantity) AS BIGINT) AS stock
    FROM daily_inventory WHERE location_id IS NOT NULL AND variant_id IS NOT NULL GROUP BY ALL
), o AS (
    SELECT DISTINCT CAST(created_at - INTERVAL 4 HOUR AS DATE) AS local_order_date, o.id, cancelled_at, schema_src,
           coalesce(s.desk_location_id, o.location_id) AS sales_location_id
    FROM shop_orders o LEFT JOIN sales_desk s ON s.customer_name = o.customer__first_name || ' ' || o.customer__last_name
    WHERE CAST(created_at - INTERVAL 4 HOUR AS DATE) >= DATE '2020-09-09'
), l AS (
    SELECT DISTINCT _sdc_source_key_id, variant_id, id, quantity FROM order_line_items WHERE variant_id IS NOT NULL
), r AS (
    SELECT DISTINCT line_item_id, quantity FROM refund_line_items
), sold AS (
    SELECT o.local_order_date, o.sales_location_id, l.variant_id,
           coalesce(l.quantity, 0) - coalesce(r.quantity, 0) AS units
    FROM o LEFT JOIN l ON o.id = l._sdc_source_key_id LEFT JOIN r ON l.id = r.line_item_id
    WHERE o.cancelled_at IS NULL
)
SELECT s.date, s.location_id, s.variant_id, s.stock, CAST(coalesce(t.sales_7d, 0) AS BIGINT) AS sales_7d,
       CASE WHEN coalesce(t.sales_7d, 0) > 0 AND s.stock IS NOT NULL THEN s.stock / (coalesce(t.sales_7d, 0) / 7.0) END AS days_of_supply
FROM stock s
LEFT JOIN (
    SELECT s2.date, s2.location_id, s2.variant_id, sum(x.units) AS sales_7d
    FROM stock s2 JOIN sold x ON x.sales_location_id = s2.location_id AND x.variant_id = s2.variant_id
                             AND x.local_order_date BETWEEN s2.date - 7 AND s2.date - 1
    GROUP BY ALL
) t ON t.date = s.date AND t.location_id = s.location_id AND t.variant_id = s.variant_id
