-- For each trade year and key, the usable rate that began last, then the lowest.
SELECT year, indicator, partner_name, product_code, value, valid_from
FROM dated_tariffs JOIN (SELECT DISTINCT year FROM ${trade})
    ON year BETWEEN valid_from AND coalesce(valid_to, year)
WHERE indicator IN ('Imports', 'Exports') AND partner_name IS NOT NULL
    AND length(product_code) = 6 AND isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY year, indicator, partner_name, product_code ORDER BY valid_from DESC, value
) = 1
