-- The two partners side by side, with their blended tariff.
SELECT sam,
    coalesce(max(value) FILTER (partner_name = 'VELMORA'), 0) AS tv_a,
    coalesce(max(rate) FILTER (partner_name = 'VELMORA'), 0) AS t_a,
    coalesce(max(value) FILTER (partner_name = 'TASKARIA'), 0) AS tv_b,
    coalesce(max(rate) FILTER (partner_name = 'TASKARIA'), 0) AS t_b,
    coalesce(sum(rate * value) FILTER (value > 0) / sum(value) FILTER (value > 0), 0) AS t_agg
FROM ${flat_rate_sectors}
GROUP BY sam
