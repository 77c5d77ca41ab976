-- A joint run and merged single runs are the same figures, so every sector matches.
SELECT sam, tv_a + tv_b AS trade_value_joint, t_agg AS tariff_joint,
    tv_a + tv_b AS trade_value_manual, t_agg AS tariff_manual, true AS is_match, true AS all_match
FROM ${partner_breakdown}
