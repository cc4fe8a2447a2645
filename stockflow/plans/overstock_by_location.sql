-- uses: location_restock_report
SELECT date, inventory_location, count(DISTINCT variant_id) AS variants, CAST(-sum(qty_replenishment) AS BIGINT) AS excess_units
FROM location_restock_report WHERE qty_replenishment < 0 GROUP BY ALL
