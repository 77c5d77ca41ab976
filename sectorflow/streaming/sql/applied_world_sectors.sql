-- World sector rows under the applied rates, for every year.
WITH rated AS (SELECT 0 AS run, 'sectors_default.json' AS map_file, * FROM ${product_trade_tariffs})
SELECT indicator, year, 'WORLD' AS partner_name, sam, trade_value, tariff FROM ${merged_sectors}
