-- Every report file with its lines, preamble values, header fields and verdict.
SELECT path,
    regexp_split_to_array(regexp_replace(decode(content, 'replace'), '^\x{FEFF}', ''), '\r?\n') AS lines,
    [regexp_replace(l, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR l IN lines[1:10]] AS preamble,
    [l FOR l IN preamble IF l LIKE 'Tên gian hàng,_%'][-1][15:] AS shop_text,
    regexp_replace(shop_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS shop_name,
    [l FOR l IN preamble
        IF regexp_full_match(l, 'Khoảng thời gian,\d\d/\d\d/\d{4} *- *\d\d/\d\d/\d{4}')][-1] AS period,
    try_strptime(period[18:27], '%d/%m/%Y')::DATE AS date_from,
    try_strptime(right(period, 10), '%d/%m/%Y')::DATE AS date_to,
    list_position([l LIKE 'Thứ tự,%' FOR l IN lines], true) AS header_at,
    [[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR l IN lines[header_at:] IF regexp_matches(l, '[^\s\pZ]')] AS records,
    records[1] AS header,
    CASE WHEN content IS NULL THEN 'unreadable'
        WHEN shop_name IS NULL OR date_from IS NULL OR date_to IS NULL THEN 'no_preamble'
        WHEN date_from <> date_to THEN 'multi_day'
        WHEN header_at IS NULL THEN 'no_header'
        WHEN try(decode(content)) IS NULL
            OR list_bool_or([len(string_split(l, '"')) % 2 = 0 FOR l IN lines[header_at:]])
            THEN 'bad_table'
        WHEN NOT list_contains(header, 'Chi phí') THEN 'no_cost_column'
        ELSE 'ok' END AS status
FROM ad_report_files
WHERE path LIKE '%.csv' AND path NOT LIKE '%/%/%'
