WITH o AS (
    SELECT schema_src, CAST(created_at - INTERVAL 4 HOUR AS DATE) AS local_order_date, id, cancelled_at FROM shop_orders
    WHERE CAST(created_at - INTERVAL 4 HOUR AS DATE) >= DATE '2020-09-09'
)
SELECT schema_src, local_order_date, count(DISTINCT id) AS orders,
       count(DISTINCT CASE WHEN cancelled_at IS NOT NULL THEN id END) AS cancelled_orders,
       count(DISTINCT CASE WHEN cancelled_at IS NOT NULL THEN id END) / count(DISTINCT id) AS cancelled_share
FROM o GROUP BY ALL
