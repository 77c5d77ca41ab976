-- The trade table with each line id counted once.
SELECT indicator, year, partner_name, product_code, sum(amount) AS value, count(*) AS n_lines
FROM (SELECT DISTINCT * FROM ${kept_lines})
GROUP BY ALL
