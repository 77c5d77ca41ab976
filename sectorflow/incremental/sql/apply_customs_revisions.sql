-- The lines as they stand after all revisions.
SELECT DISTINCT line_id, trd_desc_en, trd_yr, country_desc_en, commodity_code, value_sr,
    NULL::BIGINT AS revision_id
FROM customs_lines ANTI JOIN ${deciding_revisions} USING (line_id)
UNION ALL
SELECT line_id, trd_desc_en, trd_yr, country_desc_en, commodity_code, value_sr, revision_id
FROM ${deciding_revisions}
WHERE change_type = 'upsert'
