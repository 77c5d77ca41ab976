-- Each flow with its ceiling rate, 0 if it has none, and whether it is exempt.
SELECT indicator, year, t.partner_name, product_code, t.value AS trade_value,
    coalesce(bound.value, 0) AS rate,
    indicator = 'Imports' AND product_code IN ${intermediates} AS is_exempt
FROM ${trade} AS t LEFT JOIN ${bound_schedule} AS bound USING (indicator, product_code)
