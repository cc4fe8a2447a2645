-- uses: daily_catalog
-- Rows of last loads without a variant, with the variants known by their name elsewhere but not on their day.
WITH market_codes(market, codes) AS (VALUES
    ('Miami', ['MIA']), ('New York', ['NYC']), ('Los Angeles', ['LAX']), ('San Francisco', ['SFO']),
    ('Dallas', ['DAL']), ('Portland', ['POR']), ('BAL/WAS', ['BAL', 'WAS'])
), nameless AS (
    SELECT DISTINCT timezone('US/Eastern', timezone('UTC', load_date)) AS load_timestamp, load_date::DATE AS date, product_name,
           nullif(macro_category, '0') AS macro_category, nullif(micro_category, '0') AS micro_category,
           target_selection, qty_per_bin, qty_of_bins, unnest(coalesce(codes, [msa])) AS msa
    FROM catalog_loads LEFT JOIN market_codes ON market = msa
    WHERE coalesce(variant_id_shopify, 1) = 1 AND msa IS NOT NULL
      AND load_date IN (SELECT max(load_date) FROM catalog_loads GROUP BY load_date::DATE)
), candidate AS (
    SELECT DISTINCT r.date, r.msa, r.product_name, c.variant_id_shopify
    FROM nameless r JOIN daily_catalog c ON c.msa = r.msa AND c.product_name = r.product_name
    WHERE NOT EXISTS (FROM daily_catalog d WHERE d.date = r.date AND d.msa = r.msa AND d.variant_id_shopify = c.variant_id_shopify)
), counted AS (
    SELECT date, msa, product_name, count(*) AS n, min(variant_id_shopify) AS variant FROM candidate GROUP BY ALL
)
SELECT load_timestamp, date, CASE WHEN n = 1 THEN variant END AS variant_id_shopify, product_name, macro_category, micro_category,
       target_selection, qty_per_bin, qty_of_bins, msa, coalesce(n, 0) AS candidates
FROM nameless LEFT JOIN counted USING (date, msa, product_name)
