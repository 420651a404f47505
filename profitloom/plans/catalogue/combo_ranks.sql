-- Combos in the order they are first met while loading the exports.
SELECT combo AS combo_sku, row_number() OVER (ORDER BY min(file_no), combo) AS combo_rank
FROM (
    SELECT combo, dense_rank() OVER (ORDER BY modified_at DESC, file_name) AS file_no
    FROM {{filled_combo_rows}}
)
WHERE combo NOT IN ('', 'nan')
GROUP BY combo
