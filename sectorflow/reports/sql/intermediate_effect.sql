-- World sector tariffs with and without the exemption.
WITH rated AS (
    SELECT 0 AS run, 'sectors_default.json' AS map_file, *, rate AS tariff FROM ${bound_flows}
)
SELECT indicator, sam, exempting.trade_value, exempting.tariff AS tariff_with,
    charging.tariff AS tariff_without
FROM ${sector_tariffs_world} AS exempting
JOIN ${merged_sectors} AS charging USING (indicator, year, sam)
