-- Every partner's sector rows under the applied rates.
WITH rated AS (SELECT 0 AS run, 'sectors_default.json' AS map_file, * FROM ${product_trade_tariffs})
SELECT indicator, year, partner_name, sam, trade_value, tariff FROM ${partner_sectors}
