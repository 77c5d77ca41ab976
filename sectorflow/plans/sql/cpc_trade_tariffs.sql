-- Trade and applied tariffs by product class.
WITH pieces AS (
    SELECT indicator, year, partner_name, cpc, trade_value / n_rows AS value, tariff AS rate
    FROM ${product_trade_tariffs}
    JOIN (SELECT *, count(*) OVER (PARTITION BY hs6) AS n_rows FROM ${concordance})
        ON hs6 = product_code
)
SELECT indicator, year, partner_name, cpc, sum(value) AS trade_value,
    coalesce(sum(rate * value) FILTER (value > 0) / sum(value) FILTER (value > 0), 0) AS tariff
FROM pieces
GROUP BY ALL
