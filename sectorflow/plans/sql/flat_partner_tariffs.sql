-- One flat rate per partner on everything imported from it.
SELECT indicator, partner_name, product_code, if(partner_name = 'VELMORA', 10, 20)::DOUBLE AS value
FROM ${trade}
WHERE year = 2023 AND indicator = 'Imports' AND partner_name IN ('VELMORA', 'TASKARIA')
