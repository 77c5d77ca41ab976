-- Fault counts per scenario.
SELECT scenario_id, count(*) AS n_rows,
    count(*) FILTER (indicator IS NULL OR indicator NOT IN ('Imports', 'Exports'))
        AS n_bad_direction,
    count(*) FILTER (partner_name IS NULL) AS n_no_partner,
    count(*) FILTER (length(product_code) IS DISTINCT FROM 6) AS n_bad_codes,
    coalesce(array_to_string(
        list_sort(list(DISTINCT product_code) FILTER (length(product_code) <> 6))[:5], '|'
    ), '') AS bad_code_samples,
    count(*) FILTER (copy_no = 2) AS n_repeated_keys,
    n_bad_direction + n_no_partner + n_bad_codes + n_repeated_keys = 0 AS is_valid
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY scenario_id, indicator, partner_name, product_code)
            AS copy_no
    FROM scenario_tariffs
)
GROUP BY scenario_id
