-- The first reason to refuse each request.
WITH trade AS ${trade}, requests AS ${parsed_requests}, unknown AS (
    SELECT request_id
    FROM (SELECT request_id, unnest(names) AS partner_name FROM requests)
    ANTI JOIN trade USING (partner_name)
), foreign_rates AS (
    SELECT request_id
    FROM requests JOIN scenario_tariffs USING (scenario_id)
    WHERE (partner_name = 'WORLD' OR list_contains(names, partner_name)) IS NOT TRUE
)
SELECT request_id, CASE
    WHEN year IS NULL THEN 'bad_year'
    WHEN len(names) = 0 THEN 'unknown_partner'
    WHEN names IS DISTINCT FROM ['WORLD'] AND request_id IN (FROM unknown) THEN 'unknown_partner'
    WHEN year NOT IN (SELECT year FROM trade) THEN 'unknown_year'
    WHEN scenario_id IS NOT NULL AND n_rows IS NULL THEN 'unknown_scenario'
    WHEN n_bad_direction > 0 THEN 'bad_direction'
    WHEN request_id IN (FROM foreign_rates) THEN 'foreign_partner'
    WHEN n_bad_codes > 0 THEN 'bad_code'
    WHEN n_repeated_keys > 0 THEN 'repeated_key'
    WHEN map_file IS NOT NULL AND map_file NOT IN (
        SELECT file_name FROM ${usable_mappings} WHERE kind = 'sector_map'
    ) THEN 'bad_map'
    ELSE 'ok' END AS status
FROM requests LEFT JOIN ${validate_schedules} USING (scenario_id)
