SELECT path, shop_name, date_from AS date, row_count, spend_before_vat,
    (spend_before_vat::DECIMAL(28, 4) * 1.08)::DOUBLE AS spend
FROM {{ad_report_audit}}
WHERE status = 'ok'
