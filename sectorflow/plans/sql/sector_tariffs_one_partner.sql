-- One partner's sector rows with every rate at 100.
WITH rated AS (
    SELECT 0 AS run, 'sectors_default.json' AS map_file, *, if(is_exempt, 0, 100) AS tariff
    FROM ${bound_flows}
    WHERE year = 2023 AND partner_name = 'VELMORA'
)
SELECT indicator, year, partner_name, sam, trade_value, tariff FROM ${partner_sectors}
