-- Each acceptable request run by itself.
WITH accepted AS (
    FROM ${parsed_requests} JOIN ${validate_requests} USING (request_id) WHERE status = 'ok'
), rates AS (
    FROM scenario_tariffs WHERE isfinite(value)
), rated AS (
    SELECT request_id AS run, coalesce(map_file, 'sectors_default.json') AS map_file,
        t.indicator, t.year, t.partner_name, t.product_code, t.value AS trade_value,
        CASE WHEN coalesce(consider_intermediates, true) AND t.indicator = 'Imports'
              AND t.product_code IN ${intermediates} THEN 0
             WHEN r.scenario_id IS NULL THEN 100
             ELSE coalesce(own.value, general.value, 0) END AS tariff
    FROM accepted AS r
    JOIN ${trade} AS t
        ON t.year = r.year AND (names = ['WORLD'] OR list_contains(names, t.partner_name))
    LEFT JOIN rates AS own ON own.scenario_id = r.scenario_id AND own.indicator = t.indicator
        AND own.product_code = t.product_code AND own.partner_name = t.partner_name
    LEFT JOIN rates AS general ON general.scenario_id = r.scenario_id
        AND general.indicator = t.indicator AND general.product_code = t.product_code
        AND general.partner_name = 'WORLD'
)
SELECT request_id, indicator, s.year, partner_name, sam, trade_value, tariff
FROM ${partner_sectors} AS s JOIN accepted ON run = request_id
WHERE len(names) = 1 AND names <> ['WORLD']
UNION ALL
SELECT request_id, indicator, s.year, if(names = ['WORLD'], 'WORLD', 'AGG_COUNTRY'), sam,
    trade_value, tariff
FROM ${merged_sectors} AS s JOIN accepted ON run = request_id
WHERE len(names) > 1 OR names = ['WORLD']
