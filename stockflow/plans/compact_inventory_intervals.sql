-- uses: inventory_validity_intervals
-- Merge overlapping or touching day ranges of equal quantity per location and variant.
WITH r AS (
    SELECT inventory_location, variant_id, inventory_quantity, start_date, end_date FROM inventory_validity_intervals
    WHERE inventory_location IS NOT NULL AND variant_id IS NOT NULL AND start_date <= end_date
), s AS (
    SELECT *, max(end_date) OVER (PARTITION BY inventory_location, variant_id, inventory_quantity ORDER BY start_date, end_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM r
), g AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY inventory_location, variant_id, inventory_quantity ORDER BY start_date, end_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM s
)
SELECT inventory_location, variant_id, inventory_quantity, min(start_date) AS from_date, max(end_date) AS to_date
FROM g GROUP BY inventory_location, variant_id, inventory_quantity, grp
