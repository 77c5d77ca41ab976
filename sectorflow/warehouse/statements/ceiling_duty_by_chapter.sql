-- Yearly imports per chapter, and the duty they would bear at the ceiling rates.
SELECT
    year,
    left(product_code, 2) AS chapter,
    sum(trade.value) AS import_value,
    sum(trade.value * coalesce(rates.value, 0)) / 100 AS ceiling_duty
FROM trade
LEFT JOIN bound_rates AS rates USING (product_code)
WHERE indicator = 'Imports' AND trade.value > 0
GROUP BY ALL;
