-- Each concordance row under each map, with its product's number of rows and its sector, if any.
SELECT map_file, hs6 AS product_code, cpc, n_rows, sam
FROM (SELECT *, count(*) OVER (PARTITION BY hs6) AS n_rows FROM ${concordance})
JOIN ${cpc_sector_assignment} USING (cpc)
