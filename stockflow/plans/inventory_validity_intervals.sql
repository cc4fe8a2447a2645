-- uses: corrected_inventory_updates
-- Each update holds until the next update of its (location name, variant), else until the run time.
WITH nxt AS (
    SELECT *, lead(inventory_update_local_timestamp) OVER (
        PARTITION BY inventory_location, variant_id
        ORDER BY inventory_update_local_timestamp NULLS FIRST, inventory_quantity NULLS FIRST, location_id NULLS FIRST,
                 schema_src NULLS FIRST, inventory_update_utc_timestamp NULLS FIRST, sku_id NULLS FIRST,
                 current_inventory_indicator NULLS FIRST, product_type NULLS FIRST, product_title NULLS FIRST) AS n,
        TIMESTAMP '2021-04-01 06:00:00' + to_hours(TRY_CAST(substr(inventory_update_utc_timestamp, 20, 3) AS INTEGER)) AS open_end
    FROM corrected_inventory_updates
)
SELECT inventory_location, location_id, inventory_update_local_timestamp, variant_id, sku_id, product_type, product_title,
       inventory_quantity, inventory_update_local_timestamp AS start_timestamp,
       coalesce(n, open_end) AS end_timestamp,
       CAST(inventory_update_local_timestamp AS DATE) AS start_date,
       CASE WHEN n IS NOT NULL THEN CAST(CAST(n AS DATE) - 1 AS DATE) ELSE CAST(open_end AS DATE) END AS end_date,
       current_inventory_indicator, schema_src
FROM nxt
