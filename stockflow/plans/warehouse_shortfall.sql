-- uses: restock_totals_by_market, daily_inventory
WITH ws AS (
    SELECT t.date, t.msa, t.variant_id, t.units_needed,
           CAST(coalesce((SELECT sum(d.inventory_quantity) FROM daily_inventory d
                          WHERE d.date = t.date AND d.msa = t.msa AND d.variant_id = t.variant_id
                            AND d.inventory_location IN ('MIA-101 Sellable Stock', 'NYC-Central Warehouse', 'LAX-Central Warehouse',
                                'DAL - Central Warehouse', 'SFO - Central Warehouse', 'POR-Central Warehouse', 'NSH-Central Warehouse',
                                'AUS-Central Warehouse', 'ATL-Central Warehouse', 'HOU-044-GW02', 'MIN-031-GW02', 'BAL-019-GW03',
                                'DET-023-GW02', 'PHI-052-GW01', 'SAT-026-GW01')), 0) AS BIGINT) AS warehouse_stock
    FROM restock_totals_by_market t
)
SELECT date, msa, variant_id, units_needed, warehouse_stock,
       CAST(greatest(CASE WHEN warehouse_stock > 0 THEN units_needed - warehouse_stock ELSE units_needed END, 0) AS BIGINT) AS shortfall
FROM ws
