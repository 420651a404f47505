SELECT channel, shop_page, count(order_id) AS orders,
    coalesce(sum(revenue), 0)::DOUBLE AS gross_revenue, coalesce(sum(fee), 0) AS total_fee,
    coalesce(sum(settled), 0) AS revenue_recorded, gross_revenue - total_fee AS net_revenue,
    coalesce(sum(goods), 0) AS cogs, coalesce(sum(spend), 0) AS ads_spend,
    net_revenue - cogs - ads_spend AS gross_margin_amount,
    coalesce(round_even(round(1000 * gross_margin_amount / nullif(net_revenue, 0), 9), 0) / 10, 0)
        AS gross_margin_pct,
    gross_margin_amount AS net_profit_after_ads
FROM (
    SELECT channel, shop_page, order_id, net_revenue AS revenue, total_fee AS fee,
        revenue_recorded AS settled, cogs AS goods
    FROM {{current_orders}} JOIN {{order_fees}} USING (order_id) JOIN {{order_cogs}} USING (order_id)
    WHERE channel IS NOT NULL
    UNION ALL BY NAME
    SELECT channel, 'Kelvuna' AS shop_page, spend FROM {{ad_spend_by_channel}} WHERE spend <> 0
    UNION ALL BY NAME
    SELECT channel, shop_page, spend FROM {{ad_report_shop_totals}} WHERE spend <> 0
)
GROUP BY channel, shop_page
