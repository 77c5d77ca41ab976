-- The mean ceiling rate per product, for imports from anywhere.
WITH lines AS (
    SELECT product_code AS code,
        regexp_replace(coalesce(nullif(value, ''), '0'), '^[\s\v]+|[\s\v]+$', '', 'g') AS rate
    FROM bound_rate_lines
    WHERE product_code NOT IN ('', '999999')
)
SELECT 'Imports' AS indicator, 'WORLD' AS partner_name,
    repeat('0', 6 - length(code)) || code AS product_code, avg(try_cast(rate AS DOUBLE)) AS value
FROM lines
WHERE regexp_full_match(rate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(rate AS DOUBLE))
GROUP BY ALL
