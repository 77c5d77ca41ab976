-- The entries of every usable sector map.
SELECT file_name AS map_file, entry_no, label AS sam, code AS cpc_prefix
FROM ${mapping_entries}
WHERE kind = 'sector_map'
