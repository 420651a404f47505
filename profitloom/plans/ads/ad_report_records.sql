-- Every campaign line of the accepted reports, as fields beside the header.
SELECT path, shop_name, date_from AS date, header, unnest(records[2:]) AS fields,
    generate_subscripts(records[2:], 1) AS row_no
FROM {{checked_ad_reports}}
WHERE status = 'ok'
