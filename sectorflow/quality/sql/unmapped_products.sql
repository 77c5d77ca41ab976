-- Traded products without a concordance row, largest first.
SELECT product_code, sum(value) AS trade_value, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT partner_name) AS n_partners,
    product_code IN (
        SELECT hs22 FROM hs_correlations WHERE hs22 <> '999999'
        EXCEPT SELECT hs17 FROM hs_correlations
    ) AS is_new_code,
    row_number() OVER (ORDER BY round(sum(value), 2) DESC, product_code) AS place
FROM ${trade} ANTI JOIN ${concordance} ON hs6 = product_code
GROUP BY product_code
