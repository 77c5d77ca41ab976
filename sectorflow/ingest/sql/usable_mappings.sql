-- The mapping files that are a JSON object of arrays of strings.
WITH parsed AS (
    SELECT file_name, kind, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body
    FROM mapping_files
    WHERE ends_with(file_name, '.json')
)
SELECT * FROM parsed
WHERE json_type(body) = 'OBJECT'
    AND list_has_all(['ARRAY'], json_type(body, '$.*'))
    AND list_has_all(['VARCHAR'], json_type(body, '$.*[*]'))
