-- Each trade row beside its product's yearly total and ceiling rate.
SELECT t.indicator, year, product_code, t.partner_name,
    row_number() OVER (product ORDER BY t.partner_name) AS place, t.value AS partner_value,
    sum(t.value) OVER product AS total_value, bound.value AS bound_rate
FROM ${trade} AS t LEFT JOIN ${bound_schedule} AS bound USING (product_code)
WINDOW product AS (PARTITION BY t.indicator, year, product_code)
