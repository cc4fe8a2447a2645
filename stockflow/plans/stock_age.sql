-- uses: corrected_inventory_updates
-- Every unit is a row here: the units on hand are the newest that arrived.
WITH known AS (
    SELECT inventory_location, variant_id, greatest(inventory_quantity, 0) AS q, inventory_update_local_timestamp::DATE AS day,
           row_number() OVER (PARTITION BY inventory_location, variant_id
               ORDER BY inventory_update_local_timestamp, inventory_quantity) AS n
    FROM corrected_inventory_updates
    WHERE inventory_location IS NOT NULL AND variant_id IS NOT NULL AND inventory_quantity IS NOT NULL
      AND inventory_update_local_timestamp IS NOT NULL
), units AS (
    SELECT inventory_location, variant_id, k.day, k.n, unnest(range(greatest(k.q - coalesce(b.q, 0), 0))) AS unit
    FROM known k LEFT JOIN (SELECT inventory_location, variant_id, n + 1 AS n, q FROM known) b USING (inventory_location, variant_id, n)
), newest_first AS (
    SELECT *, row_number() OVER (PARTITION BY inventory_location, variant_id ORDER BY n DESC, unit) AS place FROM units
), on_hand AS (
    SELECT inventory_location, variant_id, arg_max(q, n) AS q FROM known GROUP BY ALL
)
SELECT inventory_location, variant_id, day AS arrived_on, count(*) AS units_left, (DATE '2021-04-01' - day)::INTEGER AS age_days
FROM newest_first JOIN on_hand USING (inventory_location, variant_id)
WHERE place <= q
GROUP BY ALL
