SELECT file_name, row_no, join_field, join_key, source,
    coalesce(regexp_replace(fee_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'Khác') AS fee_name, amount
FROM {{keyed_charges}}
WHERE join_key IS NOT NULL
