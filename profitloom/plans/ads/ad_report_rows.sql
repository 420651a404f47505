SELECT path, row_no, shop_name, date, nullif(fields[2], '') AS campaign,
    coalesce(try_cast(fields[list_position(header, 'Chi phí')] AS DECIMAL(19, 4)), 0)::DOUBLE AS cost,
    len(fields) < len(header) AS is_short
FROM {{ad_report_records}}
