-- Trade split equally over concordance rows, where it reaches a sector of the default map.
SELECT indicator, year, partner_name, product_code, sam, value, value / n_rows AS piece
FROM ${trade} JOIN ${default_routes} USING (product_code)
