-- uses: daily_inventory
SELECT date, inventory_location, variant_id, min(inventory_quantity) AS min_quantity, count(*) AS row_count
FROM daily_inventory WHERE inventory_location IS NOT NULL
GROUP BY ALL HAVING min(inventory_quantity) < 0
