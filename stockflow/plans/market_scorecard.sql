-- uses: stock_sales_catalog
-- Sales are summed per day first; a key that stands on several rows counts its week that often.
WITH per_day AS (
    SELECT msa, variant_id, date, count(*) AS copies, sum(sku_sales_quantity) AS sold
    FROM stock_sales_catalog WHERE msa IS NOT NULL AND variant_id IS NOT NULL GROUP BY ALL
), with_week AS (
    SELECT *, sum(sold) OVER (PARTITION BY msa, variant_id ORDER BY date
                              RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS week_before
    FROM per_day
)
SELECT stock_sales_catalog.*, if(stock_sales_catalog.date >= DATE '2020-09-16', week_before * copies, NULL)::BIGINT AS last_7_days_sku_sales
FROM stock_sales_catalog LEFT JOIN with_week USING (date, msa, variant_id)
