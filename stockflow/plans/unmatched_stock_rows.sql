-- uses: daily_inventory, daily_catalog
SELECT date, msa, count(*) AS lost_rows, CAST(sum(inventory_quantity) AS BIGINT) AS lost_units
FROM daily_inventory d
WHERE msa IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM daily_catalog c WHERE c.date = d.date AND c.variant_id_shopify = d.variant_id AND c.msa = d.msa)
GROUP BY ALL
