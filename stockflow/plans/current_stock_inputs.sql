-- uses: load_inventory_levels
-- Valid change rows with the update text read as a true instant (UTC).
SELECT *, strptime(substr(updated_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
          - (CASE WHEN substr(updated_at, 20, 1) = '-' THEN -1 ELSE 1 END)
            * (to_hours(CAST(substr(updated_at, 21, 2) AS INTEGER)) + to_minutes(CAST(substr(updated_at, 24, 2) AS INTEGER))) AS updated_utc
FROM load_inventory_levels
