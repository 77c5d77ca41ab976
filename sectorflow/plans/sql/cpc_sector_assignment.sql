-- Each class's longest prefix under each map, the last listed on ties.
SELECT maps.file_name AS map_file, cpc, cpc_prefix, sam
FROM ${usable_mappings} AS maps
JOIN (SELECT DISTINCT cpc FROM ${concordance}) ON kind = 'sector_map'
LEFT JOIN ${sector_maps} AS entries
    ON entries.map_file = maps.file_name AND starts_with(cpc, cpc_prefix)
QUALIFY row_number() OVER (
    PARTITION BY maps.file_name, cpc ORDER BY length(cpc_prefix) DESC, entry_no DESC
) = 1
