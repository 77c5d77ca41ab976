-- Every scenario rolled up in full, and compared with the ceiling rates where it touches trade.
WITH rates AS ${scenario_import_rates}, rated AS (
    SELECT s.scenario_id AS run, 'sectors_default.json' AS map_file, t.*,
        coalesce(own.rate, general.rate) IS NOT NULL AS is_touched,
        if(is_exempt, 0, coalesce(own.rate, general.rate, t.rate)) AS tariff
    FROM ${bound_flows} AS t
    JOIN (SELECT DISTINCT scenario_id FROM rates) AS s ON t.indicator = 'Imports'
    LEFT JOIN rates AS own ON own.scenario_id = s.scenario_id
        AND own.product_code = t.product_code AND own.partner_name = t.partner_name
    LEFT JOIN rates AS general ON general.scenario_id = s.scenario_id
        AND general.product_code = t.product_code AND general.partner_name = 'WORLD'
), touched AS (
    SELECT DISTINCT run, year, sam
    FROM rated JOIN ${default_routes} USING (product_code)
    WHERE is_touched
)
SELECT run AS scenario_id, year, sam, base.tariff AS base_tariff, new.tariff AS scenario_tariff,
    (100 + new.tariff) / nullif(100 + base.tariff, 0) AS shock
FROM ${merged_sectors} AS new
JOIN touched USING (run, year, sam)
JOIN ${yearly_world_sectors} AS base USING (indicator, year, sam)
