-- The result of the default statement: ceiling duty per year and chapter.
SELECT year, left(product_code, 2) AS chapter, sum(trade_value) AS import_value,
    sum(trade_value * rate / 100) AS ceiling_duty
FROM ${bound_flows}
WHERE indicator = 'Imports' AND trade_value > 0
GROUP BY ALL
