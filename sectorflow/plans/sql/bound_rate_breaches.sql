-- Scenario rates above the ceiling, with the imports that they apply to.
SELECT scenario_id, r.partner_name, r.product_code, rate, bound.value AS bound_rate,
    coalesce(sum(t.value) FILTER (r.partner_name IN ('WORLD', t.partner_name)), 0) AS import_value
FROM ${scenario_import_rates} AS r
JOIN ${bound_schedule} AS bound USING (product_code)
LEFT JOIN ${trade} AS t ON t.product_code = r.product_code AND t.indicator = 'Imports'
WHERE rate - bound.value > 1e-9
GROUP BY ALL
