-- Requests with trimmed names and a numeric year.
SELECT *,
    [regexp_replace(name, '^[\s\v]+|[\s\v]+$', '', 'g')
        FOR name IN coalesce(string_split(countries, ','), country_list, [])] AS names,
    try_cast(regexp_extract(year_text, '^[\s\v]*([0-9]{1,9})[\s\v]*$', 1) AS BIGINT) AS year
FROM run_requests
