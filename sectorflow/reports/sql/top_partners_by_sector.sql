-- The five largest partners per sector, and the sum of all partners' squared shares.
WITH shares AS (
    SELECT indicator, year, sam, partner_name, sum(piece) AS trade_value,
        sum(piece) / sum(sum(piece)) OVER (PARTITION BY indicator, year, sam) AS share
    FROM ${sector_pieces}
    GROUP BY indicator, year, sam, partner_name
    HAVING sum(piece) > 0
)
SELECT indicator, year, sam, partner_name,
    row_number() OVER (sector ORDER BY round(trade_value, 2) DESC, partner_name) AS place,
    trade_value, share, sum(share * share) OVER sector AS concentration
FROM shares
WINDOW sector AS (PARTITION BY indicator, year, sam)
QUALIFY place <= 5
