-- Each line's latest revision that counts.
SELECT * FROM customs_revisions
WHERE line_id IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revised_at DESC, revision_id DESC) = 1
