-- Sector rows after a plain join of trade to every schedule row that applies to it.
WITH matched AS (
    SELECT t.indicator, year, t.partner_name, t.product_code,
        t.value * greatest(count(*) FILTER (s.partner_name IN (t.partner_name, 'WORLD')), 1)
            AS trade_value,
        coalesce(min(s.value) FILTER (isfinite(s.value) AND s.partner_name = 'WORLD'),
            min(s.value) FILTER (isfinite(s.value) AND s.partner_name = t.partner_name), 0) AS rate
    FROM ${trade} AS t LEFT JOIN applied_tariffs AS s USING (indicator, product_code)
    GROUP BY t.indicator, year, t.partner_name, t.product_code, t.value
), rated AS (
    SELECT 0 AS run, 'sectors_default.json' AS map_file, *,
        if(indicator = 'Imports' AND product_code IN ${intermediates}, 0, rate) AS tariff
    FROM matched
)
SELECT indicator, year, partner_name, sam, doubled.trade_value, doubled.tariff,
    panel.trade_value AS true_value
FROM ${partner_sectors} AS doubled
JOIN ${applied_panel} AS panel USING (indicator, year, partner_name, sam)
