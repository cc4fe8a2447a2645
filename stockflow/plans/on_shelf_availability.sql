-- uses: daily_inventory, daily_catalog
-- For every catalog variant of a day and market: the selling locations, those that list it and those that hold it.
WITH shelf AS (
    SELECT * FROM daily_inventory
    WHERE location_id IS NOT NULL
      AND inventory_location NOT IN ('MIA-101 Sellable Stock', 'NYC-Central Warehouse', 'LAX-Central Warehouse',
        'DAL - Central Warehouse', 'SFO - Central Warehouse', 'POR-Central Warehouse', 'NSH-Central Warehouse',
        'AUS-Central Warehouse', 'ATL-Central Warehouse', 'HOU-044-GW02', 'MIN-031-GW02', 'BAL-019-GW03',
        'DET-023-GW02', 'PHI-052-GW01', 'SAT-026-GW01')
), market AS (
    SELECT date, msa, count(DISTINCT location_id) AS locations FROM shelf GROUP BY ALL
), offer AS (
    SELECT DISTINCT date, msa, variant_id_shopify AS variant_id FROM daily_catalog
)
SELECT o.date, o.msa, o.variant_id, any_value(m.locations) AS locations,
       count(DISTINCT s.location_id) AS locations_listed,
       count(DISTINCT s.location_id) FILTER (s.inventory_quantity > 0) AS locations_in_stock,
       count(DISTINCT s.location_id) FILTER (s.inventory_quantity > 0) / any_value(m.locations) AS availability
FROM offer o JOIN market m USING (date, msa)
LEFT JOIN shelf s ON s.date = o.date AND s.msa = o.msa AND s.variant_id = o.variant_id
GROUP BY o.date, o.msa, o.variant_id
