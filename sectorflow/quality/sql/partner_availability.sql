-- Whether each requested name occurs in trade.
WITH named AS (
    SELECT DISTINCT request_id, coalesce(name, '') AS partner_name
    FROM (
        SELECT request_id, unnest(coalesce(
            [regexp_replace(name, '^[\s\v]+|[\s\v]+$', '', 'g')
                FOR name IN string_split(countries, ',')],
            country_list
        )) AS name
        FROM run_requests
    )
), checked AS (
    SELECT *, partner_name IN (SELECT partner_name FROM ${trade}) AS found FROM named
)
SELECT *, bool_and(found) OVER (PARTITION BY request_id) AS all_found FROM checked
