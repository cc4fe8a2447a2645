-- uses: daily_net_sales, shop_markets
WITH d AS (
    SELECT n.local_order_date, m.msa, n.variant_id, CAST(sum(n.sku_sales_quantity) AS BIGINT) AS net_units
    FROM daily_net_sales n JOIN shop_markets m ON n.schema_src = m.schema_src
    WHERE n.variant_id IS NOT NULL GROUP BY ALL
)
SELECT a.local_order_date, a.msa, a.variant_id, a.net_units,
       (SELECT CAST(sum(b.net_units) AS BIGINT) FROM d b WHERE b.msa = a.msa AND b.variant_id = a.variant_id
          AND b.local_order_date BETWEEN a.local_order_date - 28 AND a.local_order_date - 1) AS trailing_units
FROM d a
