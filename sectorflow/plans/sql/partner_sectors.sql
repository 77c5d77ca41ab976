-- The staged roll-up of the enclosing statement's `rated` flows, for each of its runs and maps.
WITH classes AS (
    SELECT run, map_file, indicator, year, partner_name, cpc, sam,
        sum(trade_value / n_rows) AS value,
        coalesce(weighted_avg(tariff, greatest(trade_value / n_rows, 0)), 0) AS rate
    FROM rated JOIN ${product_routes} USING (map_file, product_code)
    WHERE sam IS NOT NULL
    GROUP BY ALL
)
SELECT run, map_file, indicator, year, partner_name, sam, sum(value) AS trade_value,
    coalesce(sum(rate * value) FILTER (value > 0) / sum(value) FILTER (value > 0), 0) AS tariff
FROM classes
GROUP BY ALL
