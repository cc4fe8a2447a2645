-- uses: daily_inventory, daily_catalog
-- Every shelf that the market's catalog of the day plans for, with the units it lacks.
WITH plan AS (
    SELECT * REPLACE (lower(target_selection) AS target_selection)
             RENAME (variant_id_shopify AS variant_id, load_timestamp AS product_updated_at),
           qty_per_bin::BIGINT * qty_of_bins AS planned
    FROM daily_catalog
)
SELECT date, product_updated_at, TIMESTAMP '2021-04-01 02:00:00' AS updated_timestamp, inventory_location, variant_id, sku_id,
       product_name, macro_category, micro_category, inventory_quantity, current_inventory_indicator, target_selection,
       qty_per_bin, qty_of_bins, planned - inventory_quantity AS qty_replenishment, msa
FROM plan JOIN daily_inventory USING (date, msa, variant_id)
