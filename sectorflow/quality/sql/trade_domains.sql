-- Sorted partners, years and intermediates, with their numbers of trade rows.
WITH trade AS ${trade}, members AS (
    SELECT 'partner' AS domain, partner_name AS member, count(*) AS n FROM trade GROUP BY ALL
    UNION ALL
    SELECT 'year', lpad(year::VARCHAR, 4, '0'), count(*) FROM trade GROUP BY ALL
    UNION ALL
    SELECT 'intermediate', hs6, count(product_code)
    FROM ${intermediates} LEFT JOIN trade ON product_code = hs6 GROUP BY ALL
)
SELECT domain, member, row_number() OVER (PARTITION BY domain ORDER BY member) AS place,
    n AS n_trade_rows
FROM members
