-- Every code of every usable mapping file, numbered in text order.
WITH members AS (
    SELECT file_name, kind, unnest(json_keys(body)) AS label,
        generate_subscripts(json_keys(body), 1) AS label_no,
        json_extract_string(unnest(json_extract(body, '$.*')), '$[*]') AS codes
    FROM ${usable_mappings}
), listed AS (
    SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1) AS code_no FROM members
)
SELECT file_name, kind, label, code,
    row_number() OVER (PARTITION BY file_name ORDER BY label_no, code_no) AS entry_no
FROM listed
