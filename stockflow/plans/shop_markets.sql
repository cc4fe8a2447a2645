-- Shop to market code; shops not listed have no market.
SELECT * FROM (VALUES ('shop_sf', 'SFO'), ('shop_la', 'LAX'), ('shop_ny', 'NYC'), ('shop_pdx', 'POR'), ('shop_mia', 'MIA'),
    ('shop_nsh', 'NSH'), ('shop_atx', 'AUS'), ('shop_dl', 'DAL'), ('shop_atl', 'ATL'), ('shop_hou', 'HOU'),
    ('shop_mnp', 'MIN'), ('shop_bal', 'BAL'), ('shop_chi', 'CHI'), ('shop_dc', 'WAS'), ('shop_det', 'DEL'),
    ('shop_phl', 'PHI'), ('shop_sea', 'SEA'), ('shop_san', 'SAN')) AS t(schema_src, msa)
