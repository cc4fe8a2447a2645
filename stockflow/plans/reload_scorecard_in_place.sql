-- uses: market_scorecard
-- The reloaded table holds exactly the scorecard's rows.
SELECT * FROM market_scorecard
