SELECT channel, shop_page, coalesce(revenue, 0) AS gross_revenue, 'direct' AS basis,
    spend AS ads_spend
FROM {{ad_report_shop_totals}} LEFT JOIN {{shop_revenue}} USING (channel, shop_page)
WHERE spend <> 0
