-- Each code's family, by following links until no new code is reached.
WITH RECURSIVE listed AS (
    SELECT unnest([hs12, hs17, hs22]) AS code, [hs12, hs17, hs22] AS same_row FROM ${edition_codes}
), links AS (
    SELECT DISTINCT code, unnest(same_row) AS neighbour FROM listed
), traded AS (
    SELECT product_code, sum(value) AS value FROM ${trade} GROUP BY ALL
), codes AS (
    SELECT code FROM listed WHERE code IS NOT NULL UNION ALL SELECT product_code FROM traded
), reach AS (
    SELECT code AS product_code, code FROM codes
    UNION
    SELECT product_code, neighbour FROM reach JOIN links USING (code)
)
SELECT product_code, family_code, count(*) OVER family AS family_size,
    coalesce(sum(value) OVER family, 0) AS family_value
FROM (SELECT product_code, min(code) AS family_code FROM reach GROUP BY ALL)
LEFT JOIN traded USING (product_code)
WINDOW family AS (PARTITION BY family_code)
