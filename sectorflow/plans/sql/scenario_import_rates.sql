-- The lowest finite import rate per scenario, partner and product.
SELECT scenario_id, partner_name, product_code, min(value) AS rate
FROM scenario_tariffs
WHERE indicator = 'Imports' AND partner_name IS NOT NULL AND isfinite(value)
GROUP BY ALL
