-- Spellings other than the most common one of the same plain name.
WITH spellings AS (
    SELECT partner_name, count(*) AS n_lines, sum(amount) AS trade_value,
        trim(regexp_replace(upper(nfc_normalize(partner_name)), '[\s\v]+', ' ', 'g'), ' ') AS plain
    FROM ${kept_lines}
    GROUP BY partner_name
)
SELECT partner_name,
    first(partner_name) OVER (PARTITION BY plain ORDER BY n_lines DESC, partner_name) AS main_name,
    n_lines, trade_value
FROM spellings
QUALIFY partner_name <> main_name
