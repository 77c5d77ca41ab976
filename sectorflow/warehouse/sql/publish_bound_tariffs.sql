-- The published ceiling rates.
SELECT product_code, value FROM ${bound_schedule}
