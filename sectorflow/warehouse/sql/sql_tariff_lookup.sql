-- The ceiling rates of the default products.
SELECT product_code, value FROM ${bound_schedule}
WHERE product_code IN ('010121', '010129', '010130')
