-- Per map and sector: prefixes listed and lost, classes and trade received.
WITH sectors AS (
    SELECT DISTINCT file_name AS map_file, unnest(json_keys(body)) AS sam
    FROM ${usable_mappings}
    WHERE kind = 'sector_map'
), prefixes AS (
    SELECT map_file, sam, count(DISTINCT cpc_prefix) AS n_prefixes,
        count(DISTINCT cpc_prefix) FILTER (winner <> sam) AS n_lost
    FROM (
        SELECT *, arg_max(sam, entry_no) OVER (PARTITION BY map_file, cpc_prefix) AS winner
        FROM ${sector_maps}
    )
    GROUP BY ALL
), received AS (
    SELECT map_file, sam, count(DISTINCT cpc) AS n_cpcs, sum(value / n_rows) AS trade_value
    FROM ${product_routes} LEFT JOIN ${trade} USING (product_code)
    GROUP BY ALL
)
SELECT map_file, sam, coalesce(n_prefixes, 0) AS n_prefixes, coalesce(n_lost, 0) AS n_lost,
    coalesce(n_cpcs, 0) AS n_cpcs, coalesce(trade_value, 0) AS trade_value
FROM sectors LEFT JOIN prefixes USING (map_file, sam) LEFT JOIN received USING (map_file, sam)
