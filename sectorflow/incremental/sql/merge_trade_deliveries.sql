-- The trade table, with the lines and the deliveries behind each value.
SELECT indicator, year, partner_name, product_code, sum(amount) AS value, count(*) AS n_lines,
    count(DISTINCT (received_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00')::INT
        + (received_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00')::INT) AS n_deliveries
FROM ${kept_lines}
GROUP BY ALL
