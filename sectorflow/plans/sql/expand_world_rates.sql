-- General applied rates once per partner of the default year, and all other rows once.
SELECT indicator, partners.partner_name, product_code, value, true AS from_world
FROM applied_tariffs
JOIN (SELECT DISTINCT partner_name FROM ${trade} WHERE year = 2023) AS partners
    ON applied_tariffs.partner_name = 'WORLD'
UNION ALL
SELECT indicator, partner_name, product_code, value, false
FROM applied_tariffs
WHERE partner_name IS DISTINCT FROM 'WORLD'
