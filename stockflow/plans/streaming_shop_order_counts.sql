-- Orders per shop and order day none of whose rows is cancelled.
WITH o AS (
    SELECT schema_src, CAST(created_at - INTERVAL 4 HOUR AS DATE) AS local_order_date, id, bool_or(cancelled_at IS NOT NULL) AS cancelled
    FROM shop_orders WHERE CAST(created_at - INTERVAL 4 HOUR AS DATE) >= DATE '2020-09-09'
    GROUP BY ALL
)
SELECT schema_src, local_order_date, count(*) FILTER (WHERE NOT cancelled) AS live_orders FROM o GROUP BY ALL
