-- The ceiling rates of chosen products.
SELECT product_code, value
FROM bound_rates
WHERE array_contains(:products, product_code);
