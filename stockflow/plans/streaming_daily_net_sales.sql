-- uses: daily_net_sales
-- The maintained table ends equal to the batch daily net sales.
SELECT * FROM daily_net_sales
