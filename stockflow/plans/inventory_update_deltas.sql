-- uses: corrected_inventory_updates
SELECT inventory_location, variant_id, inventory_update_local_timestamp, inventory_quantity, previous_quantity,
       inventory_quantity - previous_quantity AS quantity_change
FROM (
    SELECT *, lag(inventory_quantity) OVER (
        PARTITION BY inventory_location, variant_id
        ORDER BY inventory_update_local_timestamp NULLS FIRST, inventory_quantity NULLS FIRST, location_id NULLS FIRST,
                 schema_src NULLS FIRST, inventory_update_utc_timestamp NULLS FIRST, sku_id NULLS FIRST,
                 product_type NULLS FIRST, product_title NULLS FIRST, current_inventory_indicator NULLS FIRST) AS previous_quantity
    FROM corrected_inventory_updates
    WHERE inventory_location IS NOT NULL AND variant_id IS NOT NULL)
