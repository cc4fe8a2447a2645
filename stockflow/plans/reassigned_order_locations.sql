-- uses: sales_desk
SELECT o.id AS order_id, o.created_at, o.customer__first_name || ' ' || o.customer__last_name AS customer_name, o.location_id,
       coalesce(s.desk_location_id, o.location_id) AS sales_location_id
FROM shop_orders o LEFT JOIN sales_desk s ON s.customer_name = o.customer__first_name || ' ' || o.customer__last_name
WHERE coalesce(s.desk_location_id, o.location_id) IS NOT NULL
