-- Each unmapped 2022 code's distinct 2017 predecessors that the concordance knows.
WITH mapped AS (SELECT hs6 FROM ${concordance})
SELECT hs22, hs17, count(*) OVER (PARTITION BY hs22) AS n_predecessors
FROM (SELECT DISTINCT hs22, hs17 FROM ${edition_codes})
WHERE hs22 NOT IN (FROM mapped) AND hs17 IN (FROM mapped)
