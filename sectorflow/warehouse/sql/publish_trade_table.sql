-- The size of the published trade table per direction and year.
SELECT indicator, year, count(*) AS n_rows, count(DISTINCT partner_name) AS n_partners,
    count(DISTINCT product_code) AS n_products, sum(value) AS total_value
FROM ${trade}
GROUP BY ALL
