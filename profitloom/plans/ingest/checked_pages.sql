-- Every landed page with its verdict, and for a good one its list.
SELECT seq, fetched_at, endpoint,
    CASE endpoint WHEN 'orders' THEN '$.orders' WHEN 'products' THEN '$.products'
        WHEN 'insights' THEN '$.data' END AS list_path,
    CASE WHEN json_valid(body) THEN json_extract(body, list_path) END AS listed,
    CASE WHEN list_path IS NULL THEN 'unknown_endpoint'
        WHEN NOT regexp_matches(coalesce(body, ''), '[^\s\pZ]') THEN 'empty'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN json_type(listed) = 'ARRAY' THEN 'ok' ELSE 'no_list' END AS status
FROM api_pages
