-- Each product's mean ceiling duty, with duties by weight priced at the median of its imports.
WITH observed AS (
    SELECT DISTINCT line_id, product_code, amount / net_weight_kg AS price
    FROM ${kept_lines}
    WHERE indicator = 'Imports' AND amount > 0 AND net_weight_kg > 0 AND isfinite(net_weight_kg)
), coded AS (
    SELECT * REPLACE (repeat('0', 6 - length(product_code)) || product_code AS product_code)
    FROM bound_duty_lines
    WHERE product_code NOT IN ('', '999999')
), lines AS (
    SELECT product_code, coalesce(own, of_heading) AS unit_value,
        coalesce(ad_valorem, 0) AS percent,
        100 * specific_amount
            / (MAP {'kg': 1, '100 kg': 100, 't': 1000}[specific_unit] * unit_value) AS equivalent,
        isfinite(percent) AND isfinite(coalesce(specific_amount, 0))
            AND (specific_amount IS NULL OR equivalent IS NOT NULL) AS counts,
        CASE WHEN specific_amount IS NULL THEN percent
             WHEN duty_rule = 'higher' THEN greatest(percent, equivalent)
             WHEN duty_rule = 'lower' THEN least(percent, equivalent)
             ELSE percent + equivalent END AS duty
    FROM coded
    LEFT JOIN (SELECT product_code, median(price) AS own FROM observed GROUP BY ALL)
        USING (product_code)
    LEFT JOIN (
        SELECT left(product_code, 4) AS heading, median(price) AS of_heading
        FROM observed GROUP BY ALL
    ) ON heading = left(product_code, 4)
)
SELECT product_code, unit_value, avg(duty) FILTER (counts) AS rate,
    count(equivalent) FILTER (counts) AS n_converted, count(*) FILTER (NOT counts) AS n_left_out
FROM lines
GROUP BY ALL
