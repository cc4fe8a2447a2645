-- uses: current_stock_by_location
-- The maintained table ends equal to the batch latest-stock view.
SELECT * FROM current_stock_by_location
