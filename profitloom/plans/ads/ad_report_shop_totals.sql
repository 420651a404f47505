SELECT channel, shop_page, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
    sum(spend_before_vat) AS spend_before_vat, sum(spend) AS spend
FROM {{ad_report_daily}}
GROUP BY ALL
