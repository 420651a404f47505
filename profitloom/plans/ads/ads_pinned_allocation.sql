SELECT date, channel, shop_page, coalesce(gross_revenue, 0) AS gross_revenue, 'pinned' AS basis,
    spend AS ads_spend
FROM (SELECT *, 'Kelvuna' AS shop_page FROM {{ad_spend_daily_channel}} WHERE spend <> 0)
LEFT JOIN {{daily_sales_refunds}} USING (date, channel, shop_page)
