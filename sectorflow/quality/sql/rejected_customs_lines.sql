-- Each line that is left out of trade, with the first reason.
SELECT line_id, CASE
        WHEN coalesce(commodity_code, '') = '' THEN 'no_code'
        WHEN coalesce(value_sr, '') = '' THEN 'no_value'
        WHEN coalesce(country_desc_en, '') = '' THEN 'no_partner'
        WHEN coalesce(trd_desc_en, '') = '' THEN 'no_direction'
        WHEN trd_desc_en = 'Rexports' THEN 'reexport'
        WHEN NOT regexp_full_match(coalesce(trd_yr, ''), '[0-9]{4}') THEN 'bad_year'
        WHEN amount IS NULL THEN 'bad_value' END AS reason,
    value_sr, count(*) AS n_copies
FROM ${typed_lines}
WHERE reason IS NOT NULL
GROUP BY ALL
