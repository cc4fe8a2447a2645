-- Valid rows of the stock change log with the parsed local update time.
SELECT updated_at, inventory_item_id, location_id, available, current_indicator, schema_src, _sdc_received_at,
       CAST(substr(updated_at, 20, 3) AS INTEGER) AS offset_hours,
       strptime(substr(updated_at, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_hours(CAST(substr(updated_at, 20, 3) AS INTEGER)) AS update_local_timestamp,
       CAST(substr(updated_at, 1, 10) AS DATE) AS update_day
FROM inventory_levels
WHERE regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
  AND try_strptime(substr(updated_at, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
