-- uses: daily_net_sales, shop_markets
WITH w AS (
    SELECT m.msa, CAST(date_trunc('week', n.local_order_date) AS DATE) AS week_start, n.variant_id,
           CAST(sum(n.sku_sales_quantity) AS BIGINT) AS net_units
    FROM daily_net_sales n JOIN shop_markets m ON n.schema_src = m.schema_src
    WHERE n.variant_id IS NOT NULL GROUP BY ALL
)
SELECT msa, week_start, CAST(rank AS INTEGER) AS rank, variant_id, net_units FROM (
    SELECT *, row_number() OVER (PARTITION BY msa, week_start ORDER BY net_units DESC, variant_id) AS rank FROM w)
WHERE rank <= 10
