-- uses: market_scorecard
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, msa, macro_category,
       CAST(sum(sku_sales_quantity) AS BIGINT) AS net_units, count(*) AS score_rows, count(DISTINCT variant_id) AS variants
FROM market_scorecard GROUP BY ALL
