-- Totals for all goods and for each chapter, heading and product.
SELECT indicator, year, digits, left(product_code, digits) AS code, sum(value) AS trade_value,
    count(DISTINCT partner_name) AS n_partners, count(DISTINCT product_code) AS n_products
FROM (SELECT *, unnest([0, 2, 4, 6])::BIGINT AS digits FROM ${trade})
GROUP BY ALL
