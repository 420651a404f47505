-- Every charge with the order field and value that it points to, null where it has none.
SELECT *,
    CASE WHEN source IN ('shopee', 'tiktokshop', 'lazada') THEN 'name'
        WHEN source IN ('facebook', 'instagram', 'zalo', 'zalo-oa', 'admin', 'pos', 'other', 'web')
        THEN 'order_number' END AS join_field,
    CASE join_field WHEN 'name' THEN document_code
        WHEN 'order_number' THEN nullif(regexp_extract(reference, '[0-9]+$'), '') END AS join_key
FROM {{expense_dedup}}
