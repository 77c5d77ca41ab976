-- Trade by its sector under the default and under the finer map.
WITH assigned AS ${cpc_sector_assignment}, cells AS (
    SELECT indicator, year, coalesce(coarse.sam, '(none)') AS from_sam,
        coalesce(fine.sam, '(none)') AS to_sam, sum(value / n_rows) AS trade_value
    FROM ${trade}
    JOIN (SELECT *, count(*) OVER (PARTITION BY hs6) AS n_rows FROM ${concordance})
        ON hs6 = product_code
    LEFT JOIN (FROM assigned WHERE map_file = 'sectors_default.json') AS coarse USING (cpc)
    LEFT JOIN (FROM assigned WHERE map_file = 'sectors_medium.json') AS fine USING (cpc)
    GROUP BY ALL
)
SELECT *, if(sum(trade_value) OVER sector > 0, trade_value / sum(trade_value) OVER sector, NULL)
    AS weight
FROM cells
WINDOW sector AS (PARTITION BY indicator, year, from_sam)
