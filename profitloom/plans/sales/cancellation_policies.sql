SELECT policy, count(*) FILTER (kept) AS kept_orders, count(*) FILTER (NOT kept) AS dropped_orders,
    coalesce(sum(net_revenue) FILTER (kept), 0)::DOUBLE AS kept_revenue,
    coalesce(sum(net_revenue) FILTER (NOT kept), 0)::DOUBLE AS dropped_revenue
FROM {{policy_names}} LEFT JOIN {{policy_decisions}} USING (policy_no)
GROUP BY policy
