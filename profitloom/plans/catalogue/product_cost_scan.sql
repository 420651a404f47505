SELECT code AS sku, coalesce(try_cast(digits AS DECIMAL(19, 4)), 0)::DOUBLE AS unit_cost, file_name
FROM (
    SELECT *, regexp_replace(sku, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code,
        regexp_replace(unit_cost, '[^0-9.-]', '', 'g') AS digits
    FROM cost_rows
)
WHERE code NOT IN ('', 'nan')
QUALIFY row_number() OVER (PARTITION BY code ORDER BY modified_at, file_name DESC, row_no DESC) = 1
