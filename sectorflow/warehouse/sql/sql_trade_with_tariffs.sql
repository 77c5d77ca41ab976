-- A year's trade with each product's ceiling rate, if any.
SELECT year, product_code, partner_name, value AS trade_value,
    (SELECT b.value FROM ${bound_schedule} AS b WHERE b.product_code = t.product_code)
        AS bound_tariff_pct
FROM ${trade} AS t
WHERE year = 2021
