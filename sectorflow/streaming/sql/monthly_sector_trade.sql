-- Sector trade per month of declaration, on time and late.
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(declared_at))) AS first_day,
        make_timestamp(epoch_us(received_at)) >= first_day + INTERVAL 1 MONTH + INTERVAL 360 HOUR
            AS is_late
    FROM ${kept_lines}
    WHERE declared_at IS NOT NULL
)
SELECT strftime(first_day, '%Y-%m') AS month, indicator, sam,
    coalesce(sum(amount * n_here / n_rows) FILTER (NOT is_late), 0) AS on_time_value,
    coalesce(sum(amount * n_here / n_rows) FILTER (is_late), 0) AS late_value,
    count(*) FILTER (is_late) AS n_late_lines
FROM dated
JOIN (SELECT product_code, sam, n_rows, count(*) AS n_here FROM ${default_routes} GROUP BY ALL)
    USING (product_code)
GROUP BY ALL
