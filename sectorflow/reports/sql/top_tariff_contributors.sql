-- The ten products with the most duty per year and sector.
WITH duties AS (
    SELECT year, sam, product_code, sum(trade_value / n_rows * tariff / 100) AS duty
    FROM ${product_trade_tariffs} JOIN ${default_routes} USING (product_code)
    WHERE indicator = 'Imports' AND trade_value > 0 AND tariff > 0
    GROUP BY ALL
)
SELECT year, sam, product_code,
    row_number() OVER (PARTITION BY year, sam ORDER BY round(duty, 2) DESC, product_code) AS place,
    duty, duty / sum(duty) OVER (PARTITION BY year, sam) AS duty_share
FROM duties
QUALIFY place <= 10
