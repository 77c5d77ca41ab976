-- Lines more than twenty times off their product's median value per kilogram.
WITH priced AS (
    SELECT DISTINCT line_id, product_code, amount / net_weight_kg AS unit_value
    FROM ${kept_lines}
    WHERE amount > 0 AND net_weight_kg > 0 AND isfinite(net_weight_kg)
), medians AS (
    SELECT product_code, median(unit_value) AS median_unit_value
    FROM priced GROUP BY ALL HAVING count(*) >= 5
)
SELECT line_id, product_code, unit_value, median_unit_value
FROM priced JOIN medians USING (product_code)
WHERE unit_value > 20 * median_unit_value OR unit_value < median_unit_value / 20
