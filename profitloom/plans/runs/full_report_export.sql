SELECT dataset, row_count, coalesce(total, 0) AS total, false AS failed
FROM (
    SELECT 'channel_pnl' AS dataset, count(*) AS row_count, sum(gross_margin_amount) AS total
    FROM {{channel_pnl}}
    UNION ALL SELECT 'daily_pnl', count(*), sum(gross_margin_amount) FROM {{daily_pnl}}
    UNION ALL SELECT 'product_pnl', count(*), sum(gross_margin_amount) FROM {{product_pnl}}
    UNION ALL SELECT 'fee_mix', count(*), sum(amount) FROM {{fee_mix}}
    UNION ALL SELECT 'ad_spend_daily_channel', count(*), sum(spend) FROM {{ad_spend_daily_channel}}
    UNION ALL SELECT 'ad_lifetime', count(*), sum(spend) FROM {{ad_lifetime}}
    UNION ALL SELECT 'ad_hierarchy_rollup', count(*), sum(spend) FROM {{ad_hierarchy_rollup}}
    UNION ALL SELECT 'ad_report_daily', count(*), sum(spend) FROM {{ad_report_daily}}
    UNION ALL SELECT 'ad_report_shop_totals', count(*), sum(spend) FROM {{ad_report_shop_totals}}
    UNION ALL SELECT 'ad_rule_violations', count(*), sum(spend) FROM {{ad_rule_violations}}
)
UNION ALL SELECT 'ad_report_gaps', count(*), NULL, false FROM {{ad_report_gaps}}
UNION ALL SELECT 'fee_match_rate', count(*), NULL, false FROM {{fee_match_rate}}
UNION ALL SELECT 'join_key_discovery', count(*), NULL, false FROM {{join_key_discovery}}
UNION ALL SELECT 'revenue_reconciliation', count(*), NULL, false FROM {{revenue_reconciliation}}
