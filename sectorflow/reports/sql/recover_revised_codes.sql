-- Sector trade mapped directly, and through an unmapped product's 2017 predecessors.
WITH pieces AS (
    SELECT indicator, year, sam, piece AS direct, 0 AS recovered FROM ${sector_pieces}
    UNION ALL
    SELECT indicator, year, sam, 0, value / n_predecessors / n_rows
    FROM ${trade} AS t
    JOIN ${predecessors} ON hs22 = t.product_code
    JOIN ${default_routes} AS routes ON routes.product_code = hs17
)
SELECT indicator, year, sam, sum(direct) AS direct_value, sum(recovered) AS recovered_value
FROM pieces
GROUP BY ALL
