-- Every customs line with its product code and amount, or null where the amount is no number.
SELECT *,
    left(repeat('0', 8 - length(commodity_code)) || commodity_code, 6) AS product_code,
    CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(digits AS DOUBLE))
         THEN try_cast(digits AS DOUBLE) END AS amount
FROM (
    SELECT *, regexp_replace(replace(value_sr, ',', ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS digits
    FROM customs_lines
)
