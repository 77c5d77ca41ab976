-- Each imported product's own ceiling rate, or the mean of its 2012 forerunners'.
WITH bound AS ${bound_schedule}, carried AS (
    SELECT newer AS product_code, avg(value) AS mean, count(*) AS n
    FROM (
        SELECT hs12, hs17 AS newer FROM ${edition_codes}
        UNION SELECT hs12, hs22 FROM ${edition_codes}
    )
    JOIN bound ON product_code = hs12
    GROUP BY newer
)
SELECT product_code, import_value, coalesce(value, mean) AS rate,
    CASE WHEN value IS NOT NULL THEN 'direct' WHEN n > 0 THEN 'transposed' ELSE 'none' END
        AS rate_source,
    if(value IS NOT NULL, 1, coalesce(n, 0)) AS n_sources
FROM (
    SELECT product_code, sum(value) AS import_value
    FROM ${trade} WHERE indicator = 'Imports' GROUP BY ALL
)
LEFT JOIN bound USING (product_code)
LEFT JOIN carried USING (product_code)
