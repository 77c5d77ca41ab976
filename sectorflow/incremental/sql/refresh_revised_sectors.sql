-- Two full rebuilds, from the lines before and after revision, compared on the touched rows.
WITH declared AS (
    SELECT DISTINCT * FROM customs_lines
), revised AS (
    SELECT *, NULL AS net_weight_kg, NULL AS declared_at, NULL AS received_at
    FROM ${apply_customs_revisions}
), old AS (
    WITH customs_lines AS (FROM declared) FROM ${flagged_panel}
), new AS (
    WITH customs_lines AS (FROM revised) FROM ${flagged_panel}
)
SELECT indicator, year, partner_name, sam, old.trade_value AS value_before,
    old.tariff AS tariff_before, new.trade_value AS value_after, new.tariff AS tariff_after
FROM old FULL JOIN new USING (indicator, year, partner_name, sam)
WHERE old.is_touched OR new.is_touched
