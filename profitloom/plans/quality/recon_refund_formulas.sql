SELECT formula, round_even(coalesce(sum(computed), 0), 2) AS computed_total,
    round_even(coalesce(sum(control_refunded), 0)::DOUBLE, 2) AS control_total,
    round_even(coalesce(sum(coalesce(computed, 0) - control_refunded), 0), 2) AS diff_total,
    round_even(coalesce(sum(abs(coalesce(computed, 0) - control_refunded)), 0), 2) AS sum_abs_diff
FROM {{formula_names}}
LEFT JOIN {{control_days}} ON true
LEFT JOIN (
    SELECT formula, date, sum(amount) AS computed
    FROM {{refund_formula_variants}} JOIN {{order_shop_page}} USING (order_id) GROUP BY ALL
) USING (formula, date)
GROUP BY formula
