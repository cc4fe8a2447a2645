-- Connected components of variants linked by shared sku or stock item, by recursive label spreading.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT id FROM product_variants WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id AS src, b.id AS dst FROM product_variants a JOIN product_variants b
      ON (a.sku = b.sku OR a.inventory_item_id = b.inventory_item_id) AND a.id IS NOT NULL AND b.id IS NOT NULL
), reach(node, label) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT l.dst, r.label FROM reach r JOIN links l ON l.src = r.node
), groups AS (
    SELECT node AS variant_id, min(label) AS group_id FROM reach GROUP BY node
)
SELECT variant_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
