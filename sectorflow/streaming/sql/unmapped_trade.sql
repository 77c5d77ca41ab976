-- Each unmapped code's first line, and the trade lost with it.
SELECT product_code, first(line_id ORDER BY received_at, line_id) AS first_line_id,
    make_timestamp(epoch_us(min(received_at))) AS first_received_at, count(*) AS n_lines,
    sum(amount) AS trade_value
FROM ${kept_lines} ANTI JOIN ${concordance} ON hs6 = product_code
GROUP BY ALL
