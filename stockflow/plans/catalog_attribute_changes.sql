-- uses: daily_catalog
WITH days AS (
    SELECT DISTINCT variant_id_shopify, msa, date FROM daily_catalog
), prev AS (
    SELECT *, lag(date) OVER (PARTITION BY variant_id_shopify, msa ORDER BY date) AS previous_date FROM days
), plans AS (
    SELECT DISTINCT variant_id_shopify, msa, date, qty_per_bin, qty_of_bins FROM daily_catalog
)
SELECT p.variant_id_shopify, p.msa, p.date, p.previous_date,
       (SELECT count(*) FROM plans x WHERE x.variant_id_shopify = p.variant_id_shopify AND x.msa = p.msa AND x.date = p.date) AS plan_count
FROM prev p
WHERE p.previous_date IS NOT NULL AND (
    EXISTS (SELECT x.qty_per_bin, x.qty_of_bins FROM plans x WHERE x.variant_id_shopify = p.variant_id_shopify AND x.msa = p.msa AND x.date = p.date
            EXCEPT SELECT y.qty_per_bin, y.qty_of_bins FROM plans y WHERE y.variant_id_shopify = p.variant_id_shopify AND y.msa = p.msa AND y.date = p.previous_date)
    OR EXISTS (SELECT y.qty_per_bin, y.qty_of_bins FROM plans y WHERE y.variant_id_shopify = p.variant_id_shopify AND y.msa = p.msa AND y.date = p.previous_date
            EXCEPT SELECT x.qty_per_bin, x.qty_of_bins FROM plans x WHERE x.variant_id_shopify = p.variant_id_shopify AND x.msa = p.msa AND x.date = p.date))
