SELECT * FROM {{recon_order_counts}} JOIN {{policy_names}} USING (policy)
ORDER BY sum_abs_diff, policy_no, date_rule = 'local'
LIMIT 1
