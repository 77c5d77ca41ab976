-- World sector rows under the ceiling rates and the default map.
SELECT indicator, year, 'WORLD' AS partner_name, sam, trade_value, tariff
FROM ${sector_results_all_maps}
WHERE map_file = 'sectors_default.json'
