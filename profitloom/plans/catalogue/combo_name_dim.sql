SELECT combo AS combo_sku, combo_name
FROM {{filled_combo_rows}}
WHERE combo NOT IN ('', 'nan') AND combo_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY combo ORDER BY modified_at, file_name DESC, row_no) = 1
