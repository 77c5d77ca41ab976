-- Sixty alternate scalings, to partners' and then to sectors' totals of the following year.
WITH RECURSIVE cells AS (
    SELECT year, partner_name, sam, sum(piece) AS value
    FROM ${sector_pieces}
    WHERE indicator = 'Imports'
    GROUP BY ALL
    HAVING sum(piece) > 0
), fitted AS (
    SELECT year, partner_name, sam, base_value, row_total, column_total, base_value AS value,
        0 AS step
    FROM (SELECT year + 1 AS year, partner_name, sam, value AS base_value FROM cells)
    JOIN (SELECT year, partner_name, sum(value) AS row_total FROM cells GROUP BY ALL)
        USING (year, partner_name)
    JOIN (SELECT year, sam, sum(value) AS column_total FROM cells GROUP BY ALL) USING (year, sam)
    UNION ALL
    SELECT year, partner_name, sam, base_value, row_total, column_total,
        if(step % 2 = 0, value * row_total / sum(value) OVER (PARTITION BY year, partner_name),
            value * column_total / sum(value) OVER (PARTITION BY year, sam)),
        step + 1
    FROM fitted
    WHERE step < 60
)
SELECT year AS target_year, partner_name, sam, base_value, value AS balanced_value
FROM fitted
WHERE step = 60
