-- The steps from a sector's tariff in one year to the next, from value-weighted means of pieces.
WITH rates AS MATERIALIZED (
    SELECT year AS rate_year, indicator, partner_name, product_code, value AS rate
    FROM ${yearly_tariff_schedules}
), rated AS (
    SELECT indicator, year, rate_year, sam, product_code, piece,
        if(indicator = 'Imports' AND product_code IN ${intermediates}, 0,
           coalesce(own.rate, general.rate, 0)) AS rate
    FROM (SELECT *, unnest([year, year - 1]) AS rate_year FROM ${sector_pieces} WHERE value > 0)
    LEFT JOIN rates AS own USING (rate_year, indicator, partner_name, product_code)
    LEFT JOIN (FROM rates WHERE partner_name = 'WORLD') AS general
        USING (rate_year, indicator, product_code)
), earlier AS (
    SELECT * REPLACE (year + 1 AS year) FROM rated WHERE rate_year = year
), means AS (
    SELECT indicator, year, sam, tariff_before,
        weighted_avg(rate, if(rate_year = year, piece, 0)) AS tariff_after,
        weighted_avg(rate, if(rate_year < year, piece, 0)) AS at_old_rates,
        weighted_avg(coalesce(old_mean, rate), if(rate_year < year, piece, 0)) AS at_old_means
    FROM rated
    JOIN (
        SELECT indicator, year, sam, weighted_avg(rate, piece) AS tariff_before
        FROM earlier GROUP BY ALL
    ) USING (indicator, year, sam)
    LEFT JOIN (
        SELECT indicator, year, sam, product_code, weighted_avg(rate, piece) AS old_mean
        FROM earlier GROUP BY ALL
    ) USING (indicator, year, sam, product_code)
    GROUP BY ALL
), effects AS (
    SELECT * EXCLUDE (at_old_rates, at_old_means), at_old_means - tariff_before AS product_effect,
        at_old_rates - at_old_means AS partner_effect, tariff_after - at_old_rates AS rate_effect
    FROM means
)
SELECT * REPLACE (
    if(abs(product_effect) <= 1e-6, 0, product_effect) AS product_effect,
    if(abs(partner_effect) <= 1e-6, 0, partner_effect) AS partner_effect,
    if(abs(rate_effect) <= 1e-6, 0, rate_effect) AS rate_effect
)
FROM effects
