-- uses: daily_catalog
SELECT date, variant_id_shopify, msa, count(*) AS row_count, count(DISTINCT (qty_per_bin, qty_of_bins)) AS distinct_plans
FROM daily_catalog GROUP BY ALL HAVING count(*) > 1
