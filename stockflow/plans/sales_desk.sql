-- Sales-desk customers and the id of the location their orders are credited to.
SELECT d.customer_name, min(l.id) AS desk_location_id
FROM (VALUES ('Rep Desk 14', 'NYC-Central Warehouse'), ('Rep Sales 14', 'NYC-Central Warehouse'),
             ('Rep Sales 17', 'LAX-Central Warehouse'), ('Rep Sales 01', 'MIA-101 Sellable Stock')) AS d(customer_name, location_name)
JOIN locations l ON l.name = d.location_name
GROUP BY d.customer_name
