-- uses: corrected_inventory_updates
SELECT inventory_location, variant_id, last_update, last_quantity, days_since FROM (
    SELECT inventory_location, variant_id,
           max(inventory_update_local_timestamp) AS last_update,
           arg_max(inventory_quantity, (inventory_update_local_timestamp, coalesce(inventory_quantity, -9223372036854775807))) AS last_quantity,
           CAST(DATE '2021-04-01' - CAST(max(inventory_update_local_timestamp) AS DATE) AS INTEGER) AS days_since
    FROM corrected_inventory_updates
    WHERE inventory_location IS NOT NULL AND variant_id IS NOT NULL
    GROUP BY ALL)
WHERE days_since >= 14
