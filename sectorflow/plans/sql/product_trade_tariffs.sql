-- Each flow with its applied rate: the partner's own, else the general one.
SELECT t.indicator, year, t.partner_name, t.product_code, value AS trade_value,
    coalesce(own.rate, general.rate) AS scheduled_rate,
    CASE WHEN own.rate IS NOT NULL THEN 'partner'
         WHEN general.rate IS NOT NULL THEN 'world' ELSE 'none' END AS rate_source,
    t.indicator = 'Imports' AND hs6 IS NOT NULL AS is_exempt,
    if(is_exempt, 0, coalesce(scheduled_rate, 0)) AS tariff
FROM ${trade} AS t
LEFT JOIN ${applied_rates} AS own USING (indicator, partner_name, product_code)
LEFT JOIN (FROM ${applied_rates} WHERE partner_name = 'WORLD') AS general
    ON general.indicator = t.indicator AND general.product_code = t.product_code
LEFT JOIN ${intermediates} ON hs6 = t.product_code
