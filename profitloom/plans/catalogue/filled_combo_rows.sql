-- Bundle sheet rows with the SKU and name of their group, raw and trimmed.
SELECT *, regexp_replace(combo_sku, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS combo,
    regexp_replace(component_sku, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS component
FROM (
    SELECT * REPLACE (
        if(combo_alias IS NULL, NULL, coalesce(last(combo_sku IGNORE NULLS) OVER above,
            first(combo_sku IGNORE NULLS) OVER below)) AS combo_sku,
        if(combo_alias IS NULL, NULL, coalesce(last(combo_name IGNORE NULLS) OVER above,
            first(combo_name IGNORE NULLS) OVER below)) AS combo_name)
    FROM combo_rows
    WINDOW above AS (PARTITION BY file_name, modified_at, combo_alias ORDER BY row_no),
        below AS (PARTITION BY file_name, modified_at, combo_alias ORDER BY row_no
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
