-- Imports less re-exports per year and sector.
SELECT year, sam,
    coalesce(sum(amount / n_rows) FILTER (indicator = 'Imports'), 0) AS import_value,
    coalesce(sum(amount / n_rows) FILTER (indicator = 'Rexports'), 0) AS reexport_value,
    if(abs(import_value - reexport_value) <= 1e-6, 0, import_value - reexport_value)
        AS retained_value,
    if(import_value > 0, reexport_value / import_value, NULL) AS reexport_share
FROM ${readable_lines} JOIN ${default_routes} USING (product_code)
WHERE indicator IN ('Imports', 'Rexports')
GROUP BY year, sam
