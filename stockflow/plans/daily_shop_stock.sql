-- uses: daily_inventory
-- Total stock per day, shop and variant.
SELECT date, day_of_week, schema_src, variant_id, CAST(sum(inventory_quantity) AS BIGINT) AS inventory_quantity
FROM daily_inventory GROUP BY ALL
