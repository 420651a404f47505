SELECT path, status, f.shop_name, date_from, date_to,
    if(status = 'ok', count(row_no), NULL) AS row_count,
    if(status = 'ok', count(*) FILTER (is_short), NULL) AS short_rows,
    if(status = 'ok', coalesce(sum(cost), 0), NULL) AS spend_before_vat
FROM {{checked_ad_reports}} f LEFT JOIN {{ad_report_rows}} USING (path)
GROUP BY 1, 2, 3, 4, 5
