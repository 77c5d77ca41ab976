-- Each year's active flows against those of the year before.
WITH trade AS ${trade}, flows AS (
    SELECT indicator, year, sam, earlier / n_rows AS earlier, later / n_rows AS later
    FROM (SELECT * RENAME (value AS later) FROM trade WHERE value > 0)
    FULL JOIN (
        SELECT indicator, year + 1 AS year, partner_name, product_code, value AS earlier
        FROM trade WHERE value > 0
    ) USING (indicator, year, partner_name, product_code)
    JOIN ${default_routes} USING (product_code)
)
SELECT indicator, year, sam,
    coalesce(sum(earlier) FILTER (later IS NOT NULL), 0) AS continuing_before,
    coalesce(sum(later) FILTER (earlier IS NOT NULL), 0) AS continuing_after,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_value,
    coalesce(sum(earlier) FILTER (later IS NULL), 0) AS ended_value,
    coalesce(sum(later), 0) / sum(earlier) AS growth_factor
FROM flows
WHERE year IN (SELECT year FROM trade) AND year - 1 IN (SELECT year FROM trade)
GROUP BY ALL
