SELECT file_name, row_no, recorded_on, code AS document_code, fee_name, value::DOUBLE AS amount,
    source, reference, count(*) OVER (PARTITION BY recorded_on, code, fee_name, value) AS copies
FROM (
    SELECT *, regexp_replace(document_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code,
        coalesce(try_cast(amount AS DECIMAL(19, 4)), 0) AS value
    FROM expense_rows WHERE document_code IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY recorded_on, code, fee_name, value
    ORDER BY file_name, row_no) = 1
