-- World sector rows under the ceiling rates, after unmapped codes pass to their predecessors.
WITH recoded AS (
    SELECT indicator, year, partner_name, coalesce(hs17, product_code) AS code,
        sum(value / coalesce(n_predecessors, 1)) AS trade_value
    FROM ${trade} LEFT JOIN ${predecessors} ON hs22 = product_code
    GROUP BY ALL
), rated AS (
    SELECT 0 AS run, 'sectors_default.json' AS map_file, t.*, code AS product_code,
        if(code IN ${intermediates}, 0, coalesce(bound.value, 0)) AS tariff
    FROM recoded AS t
    LEFT JOIN ${bound_schedule} AS bound
        ON bound.indicator = t.indicator AND bound.product_code = code
)
SELECT indicator, year, 'WORLD' AS partner_name, sam, trade_value, tariff FROM ${merged_sectors}
