-- uses: current_stock_inputs
-- Rows at or below zero whose previous row in true update order is absent, unknown or above zero.
SELECT DISTINCT location_id, inventory_item_id, updated_utc, available FROM (
    SELECT *, lag(available) OVER (
        PARTITION BY location_id, inventory_item_id
        ORDER BY updated_utc NULLS FIRST, available NULLS FIRST, updated_at NULLS FIRST, current_indicator NULLS FIRST,
                 schema_src NULLS FIRST, _sdc_received_at NULLS FIRST) AS prev
    FROM current_stock_inputs)
WHERE available IS NOT NULL AND available <= 0 AND (prev IS NULL OR prev > 0)
