-- Per key, the rate of the last valid amendment that sets it, else the ceiling rate.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS scenario_id FROM ${bound_schedule}
    UNION ALL
    SELECT indicator, partner_name, product_code, value, scenario_id
    FROM scenario_tariffs JOIN ${validate_schedules} USING (scenario_id)
    WHERE is_valid AND isfinite(value)
)
QUALIFY row_number() OVER (
    PARTITION BY indicator, partner_name, product_code ORDER BY scenario_id DESC NULLS LAST
) = 1
