SELECT approach, date, policy, date_rule, orders,
    round_even(item_revenue::DOUBLE, 2) AS item_revenue, round_even(discount::DOUBLE, 2) AS discount,
    round_even(refund_value::DOUBLE, 2) AS refund_value,
    round_even(net_revenue::DOUBLE, 2) AS net_revenue,
    round_even(shipping_fee::DOUBLE, 2) AS shipping_fee, orders - control_orders AS diff_orders,
    round_even((net_revenue - control_kept)::DOUBLE, 2) AS diff_net
FROM {{counted_control_days}}
JOIN (
    SELECT 'old' AS approach, 'status_or_cancelled_on' AS policy, 'raw' AS date_rule
    UNION ALL
    SELECT 'best', policy, date_rule FROM {{best_counting_rule}}
) USING (policy, date_rule)
WHERE date IS NOT NULL
