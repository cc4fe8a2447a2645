-- uses: daily_net_sales
-- Each cutoff on its own: a week is forecast as a quarter of the 28 days before it.
WITH shops(schema_src, msa) AS (VALUES
    ('shop_sf', 'SFO'), ('shop_la', 'LAX'), ('shop_ny', 'NYC'), ('shop_pdx', 'POR'), ('shop_mia', 'MIA'), ('shop_nsh', 'NSH'),
    ('shop_atx', 'AUS'), ('shop_dl', 'DAL'), ('shop_atl', 'ATL'), ('shop_hou', 'HOU'), ('shop_mnp', 'MIN'), ('shop_bal', 'BAL'),
    ('shop_chi', 'CHI'), ('shop_dc', 'WAS'), ('shop_det', 'DEL'), ('shop_phl', 'PHI'), ('shop_sea', 'SEA'), ('shop_san', 'SAN')
), sales AS (
    SELECT msa, variant_id, local_order_date AS day, sku_sales_quantity AS units
    FROM daily_net_sales JOIN shops USING (schema_src) WHERE variant_id IS NOT NULL
), cutoffs AS (
    SELECT unnest(generate_series(max(day) - INTERVAL 7 DAY, min(day) + INTERVAL 27 DAY, INTERVAL (-7) DAY))::DATE AS cutoff FROM sales
), judged AS (
    SELECT cutoff, msa, variant_id,
           coalesce(sum(units) FILTER (day > cutoff), 0) AS actual,
           coalesce(sum(units) FILTER (day BETWEEN cutoff - 6 AND cutoff), 0) AS before,
           coalesce(sum(units) FILTER (day BETWEEN cutoff - 27 AND cutoff), 0) / 4 AS forecast
    FROM cutoffs JOIN sales ON day <= cutoff + 7 GROUP BY ALL
)
SELECT cutoff, msa, sum(actual)::BIGINT AS actual_units, sum((forecast - actual) ** 2) AS forecast_error, sum((before - actual) ** 2) AS repeat_error
FROM judged GROUP BY ALL
