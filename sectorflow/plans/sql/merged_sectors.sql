-- The same with all of a run's partners merged.
SELECT run, map_file, indicator, year, sam, sum(value) AS trade_value,
    coalesce(sum(rate * value) FILTER (value > 0) / sum(value) FILTER (value > 0), 0) AS tariff
FROM (SELECT *, trade_value AS value, tariff AS rate FROM ${partner_sectors})
GROUP BY ALL
