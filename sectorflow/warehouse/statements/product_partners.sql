-- Each product's yearly total and ceiling rate, with the partners behind the total.
SELECT
    indicator,
    year,
    product_code,
    sum(trade.value) AS value,
    rates.value,
    sort_array(collect_list(struct(partner_name, trade.value))) AS partners
FROM trade
LEFT JOIN bound_rates AS rates USING (product_code)
GROUP BY indicator, year, product_code, rates.value;
