-- A load counts if no later one falls on its UTC day.  Markets come as lists, so that a
-- combined market gives one row for each of its codes.
WITH market_codes(market, codes) AS (VALUES
    ('Miami', ['MIA']), ('New York', ['NYC']), ('Los Angeles', ['LAX']), ('San Francisco', ['SFO']),
    ('Dallas', ['DAL']), ('Portland', ['POR']), ('BAL/WAS', ['BAL', 'WAS'])
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY date_trunc('day', load_date) ORDER BY load_date DESC) AS age FROM catalog_loads
), rows AS (
    SELECT timezone('US/Eastern', timezone('UTC', load_date)) AS load_timestamp, load_date::DATE AS date, variant_id_shopify,
           product_name, nullif(macro_category, '0') AS macro_category, nullif(micro_category, '0') AS micro_category,
           target_selection, qty_per_bin, qty_of_bins, unnest(coalesce(codes, [msa])) AS msa
    FROM ranked LEFT JOIN market_codes ON market = msa
    WHERE age = 1 AND variant_id_shopify != 1 AND msa IS NOT NULL
)
SELECT DISTINCT * FROM rows
