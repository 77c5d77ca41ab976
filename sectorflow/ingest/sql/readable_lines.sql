-- Complete lines with a readable year and amount, re-exports included.
SELECT line_id, trd_desc_en AS indicator, try_cast(trd_yr AS BIGINT) AS year,
    country_desc_en AS partner_name, product_code, amount, net_weight_kg, declared_at, received_at
FROM ${typed_lines}
WHERE trd_desc_en <> '' AND country_desc_en <> '' AND commodity_code <> ''
    AND regexp_full_match(trd_yr, '[0-9]{4}') AND amount IS NOT NULL
