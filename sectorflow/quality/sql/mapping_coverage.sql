-- Trade that reaches a sector, lacks a class, or has a class without a sector.
WITH pieces AS (
    SELECT indicator, year, product_code, cpc, value / coalesce(n_rows, 1) AS piece,
        cpc IN (SELECT cpc FROM ${default_routes}) AS has_sector
    FROM ${trade}
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY hs6) AS n_rows FROM ${concordance})
        ON hs6 = product_code
)
SELECT indicator, year, sum(piece) AS total_value,
    coalesce(sum(piece) FILTER (has_sector), 0) AS sector_value,
    coalesce(sum(piece) FILTER (cpc IS NULL), 0) AS no_cpc_value,
    coalesce(sum(piece) FILTER (cpc IS NOT NULL AND NOT has_sector), 0) AS no_sector_value,
    count(DISTINCT product_code) AS n_products,
    count(DISTINCT product_code) FILTER (cpc IS NULL) AS n_no_cpc_products,
    if(total_value > 0, no_cpc_value / total_value, NULL) AS no_cpc_share,
    if(total_value > 0, no_sector_value / total_value, NULL) AS no_sector_share
FROM pieces
GROUP BY indicator, year
