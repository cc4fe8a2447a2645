-- uses: shop_markets
WITH l AS (
    SELECT DISTINCT name, schema_src FROM locations
    WHERE name IS NOT NULL AND name NOT IN ('MIA-101 Receiving Dock', 'GVA-Training Room', 'MIA-101-KW09',
        'NYC -Training Room', 'NYC-Trial', 'LAX - Trial', '88 Harbor Point Dr', 'Team Pantry', 'trial 1', 'trial 2')
)
SELECT l.name, l.schema_src,
       CASE WHEN l.name = 'Westside Pharmacy & Snacks' THEN 'LAX' ELSE substr(l.name, 1, 3) END AS location_msa,
       m.msa AS shop_msa
FROM l LEFT JOIN shop_markets m ON l.schema_src = m.schema_src
WHERE (CASE WHEN l.name = 'Westside Pharmacy & Snacks' THEN 'LAX' ELSE substr(l.name, 1, 3) END) IS DISTINCT FROM m.msa
