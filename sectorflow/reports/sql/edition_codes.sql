-- The three editions' padded codes on each correlation row.
SELECT CASE WHEN COLUMNS('^hs\d\d$') NOT IN ('', '999999', 'NULL', 'missing')
            THEN repeat('0', 6 - length(COLUMNS('^hs\d\d$'))) || COLUMNS('^hs\d\d$') END
FROM hs_correlations
