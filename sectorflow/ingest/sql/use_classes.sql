-- Products per end-use category; a category without any has one row with an empty code.
WITH owners AS (
    SELECT code AS bec4, arg_min(label, entry_no) AS category
    FROM ${mapping_entries}
    WHERE file_name = 'end_use.json'
    GROUP BY code
), reached AS (
    SELECT DISTINCT category, hs17
    FROM hs_correlations JOIN owners USING (bec4)
    WHERE hs17 NOT IN ('', '999999', 'NULL', 'missing')
        AND bec4 NOT IN ('', '999999', 'NULL', 'missing')
)
SELECT category, coalesce(hs17, '') AS hs6, count(hs17) OVER (PARTITION BY category) AS n_codes
FROM (SELECT DISTINCT category FROM owners) LEFT JOIN reached USING (category)
