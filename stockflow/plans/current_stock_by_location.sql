-- uses: load_inventory_levels
-- Latest row per (location, item) by true UTC instant, ties to the greatest quantity.
WITH u AS (
    SELECT *, strptime(substr(updated_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
              - (CASE WHEN substr(updated_at, 20, 1) = '-' THEN -1 ELSE 1 END)
                * (to_hours(CAST(substr(updated_at, 21, 2) AS INTEGER)) + to_minutes(CAST(substr(updated_at, 24, 2) AS INTEGER))) AS updated_utc
    FROM load_inventory_levels
)
SELECT location_id, inventory_item_id, available, updated_at, updated_utc FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, inventory_item_id
                                 ORDER BY updated_utc DESC, available DESC NULLS LAST, updated_at DESC) AS rn
    FROM u)
WHERE rn = 1
