SELECT shop_page, date, spend_before_vat, spend FROM {{ad_report_daily}}
