SELECT file_name, count(*) AS rows_read,
    count(*) FILTER (r.document_code IS NULL) AS no_code,
    count(*) FILTER (r.document_code IS NOT NULL AND copies IS NULL) AS duplicates,
    count(copies) FILTER (join_field IS NULL) AS unknown_source,
    count(join_field) FILTER (join_key IS NULL) AS no_reference,
    count(join_key) AS routed,
    coalesce(sum(c.amount) FILTER (join_key IS NOT NULL), 0) AS routed_amount
FROM expense_rows r LEFT JOIN {{keyed_charges}} c USING (file_name, row_no)
GROUP BY file_name
