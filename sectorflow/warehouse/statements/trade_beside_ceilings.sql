-- A year's trade beside each product's ceiling rate, whatever the direction or partner.
SELECT year, product_code, partner_name, trade.value AS trade_value, rates.value AS bound_tariff_pct
FROM trade
LEFT JOIN bound_rates AS rates USING (product_code)
WHERE year = :year;
