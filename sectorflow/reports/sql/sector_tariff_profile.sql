-- The spread of ceiling rates over each import sector's products.
WITH products AS (
    SELECT year, sam, product_code, bound.value AS rate, sum(piece) AS total
    FROM ${sector_pieces} AS pieces LEFT JOIN ${bound_schedule} AS bound USING (product_code)
    WHERE pieces.indicator = 'Imports'
    GROUP BY ALL
)
SELECT year, sam, count(*) AS n_products, count(*) FILTER (rate IS NULL) AS n_unrated,
    coalesce(sum(total) FILTER (rate IS NULL), 0) AS unrated_value,
    count(*) FILTER (rate = 0) AS n_duty_free, count(*) FILTER (rate > 15) AS n_peaks,
    avg(rate) AS simple_mean, median(rate) AS median_rate, max(rate) AS max_rate
FROM products
GROUP BY ALL
