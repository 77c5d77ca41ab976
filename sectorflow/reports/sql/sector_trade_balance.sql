-- Imports against exports per year, partner and sector.
SELECT year, partner_name, sam,
    coalesce(sum(piece) FILTER (indicator = 'Imports'), 0) AS import_value,
    coalesce(sum(piece) FILTER (indicator = 'Exports'), 0) AS export_value,
    if(abs(export_value - import_value) <= 1e-6, 0, export_value - import_value) AS balance,
    CASE WHEN import_value >= 0 AND export_value >= 0
         THEN 2 * least(import_value, export_value) / nullif(import_value + export_value, 0)
    END AS two_way_share
FROM ${sector_pieces}
WHERE indicator IN ('Imports', 'Exports')
GROUP BY year, partner_name, sam
