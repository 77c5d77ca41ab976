-- Value per direction, year, partner and product.
SELECT indicator, year, partner_name, product_code, sum(amount) AS value
FROM ${kept_lines}
GROUP BY ALL
