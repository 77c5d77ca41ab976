-- Products with more than one concordance row.
SELECT hs6, count(*) AS n_links, count(DISTINCT cpc) AS n_cpcs, count(DISTINCT sam) AS n_sectors,
    coalesce(any_value(value), 0) AS trade_value
FROM ${concordance}
LEFT JOIN (SELECT DISTINCT cpc, sam FROM ${default_routes}) USING (cpc)
LEFT JOIN (SELECT product_code AS hs6, sum(value) AS value FROM ${trade} GROUP BY ALL) USING (hs6)
GROUP BY hs6
HAVING count(*) > 1
