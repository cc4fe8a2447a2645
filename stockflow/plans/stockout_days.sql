-- uses: daily_inventory
SELECT inventory_location, variant_id, count(DISTINCT date) AS days_tracked,
       count(DISTINCT CASE WHEN inventory_quantity <= 0 THEN date END) AS days_out
FROM daily_inventory WHERE inventory_location IS NOT NULL AND variant_id IS NOT NULL
GROUP BY ALL
