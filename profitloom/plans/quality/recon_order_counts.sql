SELECT policy, date_rule, sum(orders)::BIGINT AS computed_total,
    coalesce(sum(control_orders), 0)::BIGINT AS control_total,
    computed_total - control_total AS diff_total,
    coalesce(sum(abs(orders - control_orders)), 0)::BIGINT AS sum_abs_diff,
    count(*) FILTER (orders = control_orders) AS exact_days
FROM {{counted_control_days}}
GROUP BY policy, date_rule
