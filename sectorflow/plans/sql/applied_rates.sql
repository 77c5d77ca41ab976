-- The lowest finite applied rate per key.
SELECT indicator, partner_name, product_code, min(value) AS rate
FROM applied_tariffs
WHERE isfinite(value)
GROUP BY ALL
