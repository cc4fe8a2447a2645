-- uses: location_restock_report
WITH t AS (
    SELECT *, CASE WHEN qty_per_bin <> 0 THEN trunc(CAST(inventory_quantity AS BIGINT) * 10 / qty_per_bin) END AS tenths
    FROM location_restock_report
)
SELECT date, inventory_location, variant_id, msa, inventory_quantity, qty_per_bin, qty_of_bins,
       tenths / 10.0 AS qty_of_bins_current,
       CAST(floor((CAST(qty_of_bins AS BIGINT) * 10 - tenths) / 10.0) AS BIGINT) AS bin_replenishment,
       CAST(floor((CAST(qty_of_bins AS BIGINT) * 10 - tenths) / 10.0) AS BIGINT) * qty_per_bin AS qty_replenishment
FROM t
