SELECT file_name, row_no, combo_alias, combo_sku, combo_name FROM {{filled_combo_rows}}
