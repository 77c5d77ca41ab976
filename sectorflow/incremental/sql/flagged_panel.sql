-- The applied panel, with the rows that a revised line reaches marked.
SELECT *, (indicator, year, partner_name, sam) IN (
    SELECT (indicator, year, partner_name, sam)
    FROM ${kept_lines}
    SEMI JOIN ${deciding_revisions} USING (line_id)
    JOIN ${default_routes} USING (product_code)
) AS is_touched
FROM ${applied_panel}
