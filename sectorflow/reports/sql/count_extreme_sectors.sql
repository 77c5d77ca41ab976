-- Import sectors that are wholly, or not at all, intermediate goods.
SELECT map_file, year, count(*) AS n_sectors,
    count(*) FILTER (tariff = 0) AS n_all_intermediate,
    count(*) FILTER (abs(tariff - 100) <= 1.5e-6) AS n_no_intermediate
FROM ${uniform_world_imports}
GROUP BY ALL
