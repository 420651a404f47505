SELECT combo AS combo_sku, nullif(nullif(component, ''), 'nan') AS component_sku,
    coalesce(sum(try_cast(qty AS DECIMAL(19, 4))) FILTER (component NOT IN ('', 'nan')), 0)::DOUBLE
        AS qty_per,
    file_name
FROM (
    SELECT combo, component, qty_per AS qty, file_name FROM {{filled_combo_rows}}
    WHERE combo NOT IN ('', 'nan')
    QUALIFY rank() OVER (PARTITION BY combo ORDER BY modified_at, file_name DESC) = 1
)
GROUP BY 1, 2, 4
QUALIFY component_sku IS NOT NULL OR count(*) OVER (PARTITION BY combo) = 1
