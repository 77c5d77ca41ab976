-- Duty as it is, with nothing exempt, and at general rates only.
SELECT year, t.partner_name, sum(trade_value) AS import_value,
    sum(trade_value * tariff / 100) AS duty,
    sum(trade_value * coalesce(scheduled_rate, 0) / 100) AS duty_no_exemption,
    sum(trade_value * if(is_exempt, 0, coalesce(rate, 0)) / 100) AS duty_general
FROM ${product_trade_tariffs} AS t
LEFT JOIN (FROM ${applied_rates} WHERE partner_name = 'WORLD') USING (indicator, product_code)
WHERE indicator = 'Imports' AND trade_value > 0
GROUP BY ALL
