-- Product and class codes at full width, repeats kept.
SELECT repeat('0', 6 - length(replace(hs_2017, '.', ''))) || replace(hs_2017, '.', '') AS hs6,
    repeat('0', 5 - length(cpc_ver_21)) || cpc_ver_21 AS cpc
FROM hs_cpc_links
WHERE hs_2017 <> '' AND cpc_ver_21 <> ''
