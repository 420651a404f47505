SELECT date, channel, coalesce(shop_page, '') AS shop_page,
    coalesce(s.gross_revenue, 0) AS gross_revenue,
    CASE WHEN orders IS NULL THEN 'unassigned' WHEN sum(s.gross_revenue) OVER pages > 0 THEN 'revenue'
        ELSE 'equal' END AS basis,
    spend * if(basis = 'revenue', s.gross_revenue / sum(s.gross_revenue) OVER pages,
        1 / count(*) OVER pages) AS ads_spend
FROM {{ad_spend_daily_channel}} LEFT JOIN {{daily_sales_refunds}} s USING (date, channel)
WHERE spend <> 0
WINDOW pages AS (PARTITION BY date, channel)
UNION ALL
SELECT date, channel, shop_page, coalesce(gross_revenue, 0), 'direct', spend
FROM {{ad_report_daily}} LEFT JOIN {{daily_sales_refunds}} USING (date, channel, shop_page)
WHERE spend <> 0
