-- uses: market_scorecard
SELECT date, msa, variant_id, inventory_quantity, last_7_days_sku_sales,
       CASE WHEN last_7_days_sku_sales > 0 AND inventory_quantity IS NOT NULL
            THEN inventory_quantity / (last_7_days_sku_sales / 7.0) END AS days_of_supply
FROM market_scorecard
