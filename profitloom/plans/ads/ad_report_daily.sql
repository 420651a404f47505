SELECT date, 'shopee' AS channel, shop_name AS shop_page, count(*) AS files,
    max(spend_before_vat) AS spend_before_vat, max(spend) AS spend
FROM {{ad_report_spend_vat}}
GROUP BY date, shop_name
