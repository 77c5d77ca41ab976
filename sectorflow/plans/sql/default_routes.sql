-- The concordance rows that reach a sector of the default map.
SELECT product_code, cpc, n_rows, sam
FROM ${product_routes}
WHERE map_file = 'sectors_default.json' AND sam IS NOT NULL
