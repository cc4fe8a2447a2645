-- uses: market_scorecard
-- With earlier dates stored from the same inputs, the refreshed table equals the full scorecard.
SELECT * FROM market_scorecard
