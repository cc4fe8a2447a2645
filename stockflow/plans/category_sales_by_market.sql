-- uses: daily_net_sales, daily_catalog, shop_markets
WITH s AS (
    SELECT n.*, m.msa FROM daily_net_sales n LEFT JOIN shop_markets m ON n.schema_src = m.schema_src
), c AS (
    SELECT DISTINCT date, variant_id_shopify, msa, macro_category FROM daily_catalog
)
SELECT s.local_order_date, s.msa, c.macro_category, CAST(sum(s.sku_sales_quantity) AS BIGINT) AS net_units
FROM s LEFT JOIN c ON c.date = s.local_order_date AND c.variant_id_shopify = s.variant_id AND c.msa = s.msa
GROUP BY ALL
