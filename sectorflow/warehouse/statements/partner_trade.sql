-- One partner's trade in chosen years.
SELECT indicator, year, partner_name, product_code, value
FROM trade
WHERE array_contains(:years, year) AND partner_name = :partner;
