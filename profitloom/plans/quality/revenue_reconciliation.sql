SELECT 'order_counts' AS check_name, policy || '|' || date_rule AS best,
    computed_total::DOUBLE AS computed_total, control_total::DOUBLE AS control_total,
    sum_abs_diff::DOUBLE AS sum_abs_diff
FROM {{best_counting_rule}}
UNION ALL (
    SELECT 'refund_formula', formula, computed_total, control_total, sum_abs_diff
    FROM {{recon_refund_formulas}} JOIN {{formula_names}} USING (formula)
    ORDER BY sum_abs_diff, formula_no LIMIT 1
)
UNION ALL (
    SELECT 'refund_dating', dating, computed_total, control_total, sum_abs_diff
    FROM {{recon_refund_dating}} ORDER BY sum_abs_diff, dating LIMIT 1
)
UNION ALL
SELECT 'daily_net', 'production', coalesce(sum(computed_net), 0), coalesce(sum(control_net), 0),
    coalesce(sum(abs(diff_net)), 0)
FROM {{recon_daily_net}}
