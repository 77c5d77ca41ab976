-- Sector trade divided equally among each product's end uses.
WITH parts AS (
    SELECT indicator, year, sam, coalesce(category, '(none)') AS category,
        sum(piece / coalesce(n_uses, 1)) AS trade_value
    FROM ${sector_pieces}
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY hs6) AS n_uses FROM ${use_classes})
        ON hs6 = product_code
    GROUP BY ALL
)
SELECT *, if(sum(trade_value) OVER sector > 0, trade_value / sum(trade_value) OVER sector, NULL)
    AS share
FROM parts
WINDOW sector AS (PARTITION BY indicator, year, sam)
