-- uses: location_restock_report, warehouse_gated_restock_report, market_scorecard
SELECT 'daily_location_inventory' AS report, count(*) AS row_count FROM location_restock_report
UNION ALL SELECT 'warehouse_restock', count(*) FROM warehouse_gated_restock_report
UNION ALL SELECT 'score_card', count(*) FROM market_scorecard
