-- A rate of 100 on everything traded in the default year.
SELECT DISTINCT indicator, 'WORLD' AS partner_name, product_code, 100::DOUBLE AS value
FROM ${trade}
WHERE year = 2023
