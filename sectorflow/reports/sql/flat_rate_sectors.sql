-- Two partners' import sectors at flat rates of 10 and 20.
WITH rated AS (
    SELECT 0 AS run, 'sectors_default.json' AS map_file, *,
        CASE WHEN is_exempt THEN 0 WHEN partner_name = 'VELMORA' THEN 10 ELSE 20 END AS tariff
    FROM ${bound_flows}
    WHERE year = 2023 AND indicator = 'Imports' AND partner_name IN ('VELMORA', 'TASKARIA')
)
SELECT partner_name, sam, trade_value AS value, tariff AS rate FROM ${partner_sectors}
