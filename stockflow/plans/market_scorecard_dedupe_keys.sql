-- uses: stock_sales_catalog
-- One row per (date, market, variant): smallest categories, selection and load time, NULLs last; trailing sum without repeats.
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY date, msa, variant_id
            ORDER BY macro_category NULLS LAST, micro_category NULLS LAST, target_selection NULLS LAST, load_timestamp NULLS LAST,
                     last_7_days_begin NULLS FIRST, day_of_week NULLS FIRST, inventory_quantity NULLS FIRST, sku_sales_quantity NULLS FIRST) AS rn
        FROM stock_sales_catalog)
    WHERE rn = 1
)
SELECT a.*,
       CASE WHEN a.date < DATE '2020-09-16' OR a.msa IS NULL OR a.variant_id IS NULL THEN NULL
            ELSE (SELECT CAST(sum(b.sku_sales_quantity) AS BIGINT) FROM one b
                  WHERE b.msa = a.msa AND b.variant_id = a.variant_id AND b.date BETWEEN a.date - 7 AND a.date - 1) END AS last_7_days_sku_sales
FROM one a
