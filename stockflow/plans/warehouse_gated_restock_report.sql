-- uses: location_restock_report
-- Rows stay if any warehouse row of the same day, variant and market has stock.
WITH warehouses(name) AS (VALUES
    ('MIA-101 Sellable Stock'), ('NYC-Central Warehouse'), ('LAX-Central Warehouse'), ('DAL - Central Warehouse'),
    ('SFO - Central Warehouse'), ('POR-Central Warehouse'), ('NSH-Central Warehouse'), ('AUS-Central Warehouse'),
    ('ATL-Central Warehouse'), ('HOU-044-GW02'), ('MIN-031-GW02'), ('BAL-019-GW03'), ('DET-023-GW02'),
    ('PHI-052-GW01'), ('SAT-026-GW01')
)
SELECT r.* FROM location_restock_report r LEFT JOIN warehouses ON name = inventory_location
WHERE variant_id IS NOT NULL AND msa IS NOT NULL
QUALIFY max(if(name IS NULL, 0, inventory_quantity)) OVER (PARTITION BY date, variant_id, msa) > 0
