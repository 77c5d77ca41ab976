-- World import sectors with every rate at 100 and intermediates exempt, for every map and year.
WITH rated AS (
    SELECT 0 AS run, file_name AS map_file, flows.*, if(is_exempt, 0, 100) AS tariff
    FROM ${bound_flows} AS flows JOIN ${usable_mappings} ON kind = 'sector_map'
    WHERE indicator = 'Imports'
)
SELECT * FROM ${merged_sectors}
