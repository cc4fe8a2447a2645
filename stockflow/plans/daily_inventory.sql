-- uses: inventory_validity_intervals, report_calendar
-- Range join of validity intervals with report days.
SELECT c.date, c.day_of_week, i.inventory_location,
       CASE WHEN i.inventory_location = 'Westside Pharmacy & Snacks' THEN 'LAX' ELSE substr(i.inventory_location, 1, 3) END AS msa,
       i.location_id, i.variant_id, i.sku_id, i.product_type, i.product_title, i.inventory_quantity,
       i.current_inventory_indicator, i.schema_src
FROM inventory_validity_intervals i
JOIN report_calendar c ON c.date BETWEEN i.start_date AND i.end_date
