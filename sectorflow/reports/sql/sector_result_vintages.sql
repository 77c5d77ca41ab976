-- A whole run for each year's end, from the lines and revisions that had arrived by then.
WITH received AS (
    SELECT DISTINCT *, year(make_timestamp(epoch_us(received_at))) AS since FROM customs_lines
), revised AS (
    SELECT *, year(make_timestamp(epoch_us(revised_at))) AS since FROM customs_revisions
), vintages AS (
    SELECT since AS vintage, lag(since) OVER (ORDER BY since) AS previous
    FROM (SELECT since FROM received UNION SELECT since FROM revised)
), deciding AS (
    FROM revised JOIN vintages ON since <= vintage
    WHERE line_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY vintage, line_id ORDER BY revised_at DESC, revision_id DESC
    ) = 1
), standing AS (
    FROM received JOIN vintages ON since <= vintage ANTI JOIN deciding USING (vintage, line_id)
    UNION ALL BY NAME
    FROM deciding WHERE change_type = 'upsert'
), flows AS (
    -- Cleaning passes line_id through, so it carries the vintage here.
    WITH customs_lines AS (SELECT * REPLACE (vintage AS line_id) FROM standing)
    SELECT line_id AS run, indicator, year, partner_name, product_code, sum(amount) AS trade_value
    FROM ${kept_lines} GROUP BY ALL
), rated AS (
    SELECT flows.*, 'sectors_default.json' AS map_file,
        if(product_code IN ${intermediates}, 0, coalesce(bound.value, 0)) AS tariff
    FROM flows LEFT JOIN ${bound_schedule} AS bound USING (indicator, product_code)
), sectors AS MATERIALIZED (
    SELECT run AS vintage, * EXCLUDE (run, map_file) FROM ${merged_sectors}
)
SELECT sectors.*, previous_value, previous_tariff
FROM sectors JOIN vintages USING (vintage)
LEFT JOIN sectors AS before (previous, indicator, year, sam, previous_value, previous_tariff)
    USING (previous, indicator, year, sam)
