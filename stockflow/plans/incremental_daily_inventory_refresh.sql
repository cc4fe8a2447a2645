-- uses: daily_inventory
-- After the refresh the stored table equals the daily inventory built from all inputs.
SELECT * FROM daily_inventory
