-- Three partners as one bloc under the applied rates, with nothing exempt.
WITH rated AS (
    SELECT 0 AS run, 'sectors_medium.json' AS map_file, * REPLACE (
        if(indicator IN ('Imports', 'Exports'), coalesce(scheduled_rate, 0), 0) AS tariff
    )
    FROM ${product_trade_tariffs}
    WHERE year = 2023 AND partner_name IN ('VELMORA', 'TASKARIA', 'ORUNDEL')
)
SELECT indicator, year, 'AGG_COUNTRY' AS partner_name, sam, trade_value, tariff
FROM ${merged_sectors}
