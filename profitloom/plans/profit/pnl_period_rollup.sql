SELECT *,
    coalesce(round_even(round(1000 * gross_margin_amount / nullif(net_revenue, 0), 9), 0) / 10, 0)
        AS gross_margin_pct
FROM (
    SELECT period, level, if(level <> 'total', channel, NULL) AS channel,
        if(level = 'shop', shop_page, NULL) AS shop_page, sum(orders)::BIGINT AS orders,
        sum(gross_revenue) AS gross_revenue, sum(total_fee) AS total_fee,
        sum(net_revenue) AS net_revenue, sum(cogs) AS cogs, sum(ads_spend) AS ads_spend,
        sum(gross_margin_amount) AS gross_margin_amount
    FROM (
        SELECT *, unnest([
            strftime(date, '%Y-%m'), strftime(date, '%Y'),
            if(date BETWEEN DATE '2026-07-25' AND DATE '2026-07-31', 'last_7_days', NULL),
            if(date BETWEEN DATE '2026-07-02' AND DATE '2026-07-31', 'last_30_days', NULL)
        ]) AS period
        FROM (SELECT *, unnest(['shop', 'channel', 'total']) AS level FROM {{daily_pnl}})
    )
    WHERE period IS NOT NULL
    GROUP BY ALL
)
