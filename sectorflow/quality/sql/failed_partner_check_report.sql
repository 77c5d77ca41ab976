-- Each request's names that trade lacks and, if there is any, all the partners that it has.
WITH partners AS (
    SELECT DISTINCT partner_name FROM ${trade}
), listed AS (
    SELECT request_id, coalesce(
        [regexp_replace(name, '^[\s\v]+|[\s\v]+$', '', 'g') FOR name IN string_split(countries, ',')],
        [coalesce(name, '') FOR name IN country_list]
    ) AS names
    FROM run_requests
), missing AS (
    FROM (
        SELECT request_id, unnest(names) AS partner_name, generate_subscripts(names, 1) AS position
        FROM listed
    ) ANTI JOIN partners USING (partner_name)
)
SELECT *, (SELECT count(*) FROM partners) AS n_available
FROM (
    SELECT 'missing' AS section, request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY position) AS place, partner_name
    FROM missing
    UNION ALL
    SELECT 'available', 0, row_number() OVER (ORDER BY partner_name), partner_name
    FROM partners WHERE EXISTS (FROM missing)
)
