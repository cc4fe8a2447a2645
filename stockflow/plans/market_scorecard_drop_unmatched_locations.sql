-- uses: market_scorecard
-- keeps: corrected_inventory_updates WHERE inventory_location IS NOT NULL
-- The scorecard as if the stock of unnamed and excluded locations had never been recorded.
FROM market_scorecard
