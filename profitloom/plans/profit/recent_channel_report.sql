SELECT channel, shop_page, orders, gross_revenue, total_fee, gross_revenue - total_fee AS net_revenue,
    cogs, net_revenue - cogs AS gross_margin_amount,
    coalesce(round_even(round(1000 * gross_margin_amount / nullif(net_revenue, 0), 9), 0) / 10, 0)
        AS gross_margin_pct,
    (SELECT coalesce(sum(spend), 0) FROM {{ad_day_facts}}
        WHERE date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31') AS unallocated_ads_spend
FROM (
    SELECT channel, shop_page, count(*) AS orders, sum(gross_revenue) AS gross_revenue,
        sum(total_fee) AS total_fee, sum(cogs) AS cogs
    FROM {{order_profit}} WHERE channel IS NOT NULL AND date >= DATE '2026-07-01' GROUP BY ALL
)
