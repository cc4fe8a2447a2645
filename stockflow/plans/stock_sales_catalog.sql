-- uses: daily_shop_stock, daily_net_sales, daily_catalog, shop_markets
-- A shop's stock of the day beside what it sold and what its market's catalog says.
WITH sold AS (
    SELECT * RENAME (local_order_date AS date) FROM daily_net_sales
), listed AS (
    SELECT date, msa, variant_id_shopify AS variant_id, macro_category, micro_category, lower(target_selection) AS target_selection, load_timestamp
    FROM daily_catalog
)
SELECT date, (date - INTERVAL 7 DAY)::DATE AS last_7_days_begin, day_of_week, msa, variant_id, inventory_quantity,
       ifnull(sku_sales_quantity, 0)::BIGINT AS sku_sales_quantity, macro_category, micro_category, target_selection, load_timestamp
FROM daily_shop_stock
LEFT JOIN shop_markets USING (schema_src)
LEFT JOIN sold USING (date, schema_src, variant_id)
LEFT JOIN listed USING (date, msa, variant_id)
