-- The coefficient that cuts each sector's mean tariff by 30 percent, by bisecting its logarithm.
WITH RECURSIVE pieces AS (
    SELECT year, sam, if(is_exempt, 0, greatest(rate, 0)) AS t, sum(trade_value / n_rows) AS weight
    FROM ${bound_flows} JOIN ${default_routes} USING (product_code)
    WHERE indicator = 'Imports' AND trade_value > 0
    GROUP BY ALL
), guesses AS (
    SELECT DISTINCT year, sam, 0::DOUBLE AS log_a, 32::DOUBLE AS stride FROM pieces WHERE t > 0
    UNION ALL
    SELECT year, sam,
        log_a + if(sum(weight * t / (1 + t / exp(log_a))) < 0.7 * sum(weight * t), stride, -stride),
        stride / 2
    FROM guesses JOIN pieces USING (year, sam)
    WHERE stride > 1e-13
    GROUP BY year, sam, log_a, stride
)
SELECT year, sam, sum(weight * t) / sum(weight) AS base_tariff, exp(log_a) AS coefficient,
    max(exp(log_a) * t / (exp(log_a) + t)) AS max_rate_after
FROM guesses JOIN pieces USING (year, sam)
WHERE stride <= 1e-13
GROUP BY year, sam, log_a
