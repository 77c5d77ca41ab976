-- World import tariffs as they are, and with only purely intermediate goods exempt.
WITH sole_use AS (
    SELECT hs6 FROM ${use_classes} GROUP BY hs6 HAVING bool_and(category = 'Intermediate')
), rated AS (
    SELECT 0 AS run, 'sectors_default.json' AS map_file, *,
        if(product_code IN (FROM sole_use), 0, rate) AS tariff
    FROM ${bound_flows}
    WHERE indicator = 'Imports'
)
SELECT sam, wide.trade_value, wide.tariff AS tariff_any_use, narrow.tariff AS tariff_sole_use
FROM ${sector_tariffs_world} AS wide JOIN ${merged_sectors} AS narrow USING (indicator, year, sam)
