-- uses: daily_catalog
-- Runs of consecutive catalog days on which a variant and market held one attribute tuple.
WITH c AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM daily_catalog)
), held AS (
    SELECT DISTINCT variant_id_shopify, msa, product_name, macro_category, micro_category, target_selection, qty_per_bin, qty_of_bins, date
    FROM daily_catalog
), numbered AS (
    SELECT h.*, c.day_no - row_number() OVER (
        PARTITION BY variant_id_shopify, msa, product_name, macro_category, micro_category, target_selection, qty_per_bin, qty_of_bins
        ORDER BY c.day_no) AS run
    FROM held h JOIN c USING (date)
)
SELECT variant_id_shopify, msa, product_name, macro_category, micro_category, target_selection, qty_per_bin, qty_of_bins,
       min(date) AS valid_from, max(date) AS valid_to
FROM numbered
GROUP BY variant_id_shopify, msa, product_name, macro_category, micro_category, target_selection, qty_per_bin, qty_of_bins, run
