-- uses: daily_order_counts
SELECT * FROM daily_order_counts ORDER BY local_order_date NULLS LAST, last_7_day_begin_date NULLS LAST, sales_location_id NULLS LAST
