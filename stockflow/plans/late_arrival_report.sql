-- uses: current_stock_inputs
SELECT CAST(updated_utc AS DATE) AS update_date, schema_src, count(*) AS rows,
       count(CASE WHEN epoch(_sdc_received_at) - epoch(updated_utc) > 86400 THEN 1 END) AS late_rows,
       max(epoch(_sdc_received_at) - epoch(updated_utc)) / 3600.0 AS max_lag_hours
FROM current_stock_inputs WHERE _sdc_received_at IS NOT NULL
GROUP BY ALL
