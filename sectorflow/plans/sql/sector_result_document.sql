-- The elements of two partners' result document.
WITH rated AS (
    SELECT 0 AS run, 'sectors_default.json' AS map_file, *, if(is_exempt, 0, rate) AS tariff
    FROM ${bound_flows}
    WHERE year = 2023 AND partner_name IN ('VELMORA', 'CÔTE D''AMBREL')
), result AS ${merged_sectors}, elements AS (
    SELECT 'data' AS section, indicator, sam AS entry, year, 'AGG_COUNTRY' AS partner_name,
        trade_value, tariff
    FROM result
    UNION ALL
    SELECT lower(indicator), '', sam, NULL, NULL, trade_value, tariff
    FROM result WHERE indicator IN ('Imports', 'Exports')
    UNION ALL
    SELECT 'intermediate_hs6', '', hs6, NULL, NULL, NULL, NULL FROM ${intermediates}
)
SELECT 'sam_trade_tariffs_velmora_c_te_d_ambrel_2023.json' AS file_name, * FROM elements
