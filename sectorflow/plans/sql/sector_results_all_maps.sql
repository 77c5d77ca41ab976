-- World sector rows under the ceiling rates, for every map and year.
WITH rated AS (
    SELECT 0 AS run, file_name AS map_file, flows.*, if(is_exempt, 0, rate) AS tariff
    FROM ${bound_flows} AS flows JOIN ${usable_mappings} ON kind = 'sector_map'
)
SELECT map_file, indicator, year, sam, trade_value, tariff FROM ${merged_sectors}
