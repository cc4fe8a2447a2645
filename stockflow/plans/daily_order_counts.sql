-- uses: reassigned_order_locations
SELECT CAST(timezone('US/Eastern', timezone('UTC', created_at)) AS DATE) AS local_order_date,
       CAST(CAST(timezone('US/Eastern', timezone('UTC', created_at)) AS DATE) - 7 AS DATE) AS last_7_day_begin_date,
       sales_location_id, count(*) AS count_of_orders
FROM reassigned_order_locations GROUP BY ALL
