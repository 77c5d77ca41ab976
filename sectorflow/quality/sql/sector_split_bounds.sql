-- Sector values with every shared product split equally, left out, or counted whole.
WITH products AS (
    SELECT indicator, year, product_code, sum(value) AS value FROM ${trade} GROUP BY ALL
), shares AS (
    SELECT product_code, sam, count(*) / max(n_rows) AS share FROM ${default_routes} GROUP BY ALL
)
SELECT indicator, year, sam, sum(value * share) AS trade_value,
    coalesce(sum(value) FILTER (share = 1 OR value < 0), 0) AS low_value,
    coalesce(sum(value) FILTER (share = 1 OR value > 0), 0) AS high_value,
    count(*) FILTER (share < 1) AS n_shared_products
FROM products JOIN shares USING (product_code)
GROUP BY ALL
