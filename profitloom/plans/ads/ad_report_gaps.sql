SELECT shop_page,
    unnest(generate_series(DATE '2026-04-01', DATE '2026-07-31', INTERVAL 1 DAY))::DATE AS date
FROM {{ad_report_shop_totals}}
EXCEPT
SELECT shop_page, date FROM {{ad_report_daily}}
