SELECT rule_set, ad_id, spend, violation_reasons FROM {{ad_rule_violations}} WHERE level = 'ad'
