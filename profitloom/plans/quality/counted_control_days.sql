-- Orders and revenue parts on each control day, under each policy and date rule.
SELECT c.policy_no, policy, c.date_rule, c.date, control_orders, control_kept,
    count(order_id) AS orders, coalesce(sum(item_revenue), 0) AS item_revenue,
    coalesce(sum(discount), 0) AS discount, coalesce(sum(refund_value), 0) AS refund_value,
    coalesce(sum(net_revenue), 0) AS net_revenue, coalesce(sum(shipping_fee), 0) AS shipping_fee
FROM (
    SELECT *, unnest(['raw', 'local']) AS date_rule
    FROM {{policy_names}} LEFT JOIN {{control_days}} ON true
) c
LEFT JOIN (
    SELECT *, unnest(['raw', 'local']) AS date_rule,
        unnest([try_cast(regexp_extract(created_on, '^\d{4}-\d\d-\d\d') AS DATE), date]) AS day
    FROM {{policy_decisions}} WHERE kept
) o ON o.policy_no = c.policy_no AND o.date_rule = c.date_rule AND o.day = c.date
GROUP BY ALL
