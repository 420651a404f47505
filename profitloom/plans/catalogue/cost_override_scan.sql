SELECT code AS sku, coalesce(try_cast(unit_cost AS DECIMAL(19, 4)), 0)::DOUBLE AS unit_cost
FROM (SELECT *, regexp_replace(sku, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code FROM cost_overrides)
WHERE code <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY code)
