-- uses: daily_order_counts
SELECT local_order_date, sales_location_id, sum(count_of_orders) OVER eight_days ::BIGINT AS last_7_day_sales
FROM daily_order_counts
WINDOW eight_days AS (PARTITION BY sales_location_id ORDER BY local_order_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW)
