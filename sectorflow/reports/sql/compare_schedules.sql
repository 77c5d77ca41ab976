-- Import tariffs under the uniform and the ceiling schedule.
SELECT sam, uniform.tariff AS tariff_uniform, bound.tariff AS tariff_bound,
    if(abs(100 - uniform.tariff) <= 1e-9, 0, 100 - uniform.tariff) AS intermediate_share,
    row_number() OVER (ORDER BY round(intermediate_share, 6) DESC, sam) AS place
FROM ${uniform_world_imports} AS uniform
JOIN ${sector_tariffs_world} AS bound USING (indicator, year, sam)
WHERE map_file = 'sectors_default.json'
