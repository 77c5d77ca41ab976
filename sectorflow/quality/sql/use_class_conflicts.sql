-- Imported products whose number of end uses is not one.
SELECT product_code, count(category) AS n_categories,
    coalesce(string_agg(category, '|' ORDER BY category), '') AS categories,
    coalesce(bool_or(category = 'Intermediate'), false) AS is_exempt, import_value
FROM (
    SELECT product_code, sum(value) AS import_value
    FROM ${trade} WHERE indicator = 'Imports' GROUP BY ALL
)
LEFT JOIN ${use_classes} ON hs6 = product_code
GROUP BY product_code, import_value
HAVING count(category) <> 1
