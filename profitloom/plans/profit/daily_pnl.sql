SELECT date, channel, shop_page, coalesce(sum(sales), 0)::BIGINT AS orders,
    coalesce(sum(revenue), 0) AS gross_revenue, coalesce(sum(fee), 0) AS total_fee,
    coalesce(sum(settled), 0) AS revenue_recorded, gross_revenue - total_fee AS net_revenue,
    coalesce(sum(goods), 0) AS cogs, coalesce(sum(spend), 0) AS ads_spend,
    net_revenue - cogs - ads_spend AS gross_margin_amount,
    coalesce(round_even(round(1000 * gross_margin_amount / nullif(net_revenue, 0), 9), 0) / 10, 0)
        AS gross_margin_pct
FROM (
    SELECT date, channel, shop_page, orders AS sales, gross_revenue AS revenue
    FROM {{daily_sales_refunds}}
    UNION ALL BY NAME
    SELECT date, channel, shop_page, total_fee AS fee, before_refund_recorded AS settled, cogs AS goods
    FROM {{order_shop_page}} JOIN {{order_fees}} USING (order_id) JOIN {{order_cogs}} USING (order_id)
    WHERE channel IS NOT NULL
    UNION ALL BY NAME
    SELECT date, channel, 'Kelvuna' AS shop_page, spend FROM {{ad_spend_daily_channel}} WHERE spend <> 0
    UNION ALL BY NAME
    SELECT date, channel, shop_page, spend FROM {{ad_report_daily}} WHERE spend <> 0
)
GROUP BY date, channel, shop_page
