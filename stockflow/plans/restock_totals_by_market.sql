-- uses: location_restock_report
SELECT date, msa, variant_id, CAST(sum(qty_replenishment) AS BIGINT) AS units_needed, count(DISTINCT inventory_location) AS locations
FROM location_restock_report
WHERE inventory_location NOT IN ('MIA-101 Sellable Stock', 'NYC-Central Warehouse', 'LAX-Central Warehouse',
        'DAL - Central Warehouse', 'SFO - Central Warehouse', 'POR-Central Warehouse', 'NSH-Central Warehouse',
        'AUS-Central Warehouse', 'ATL-Central Warehouse', 'HOU-044-GW02', 'MIN-031-GW02', 'BAL-019-GW03',
        'DET-023-GW02', 'PHI-052-GW01', 'SAT-026-GW01')
  AND qty_replenishment > 0
GROUP BY ALL
