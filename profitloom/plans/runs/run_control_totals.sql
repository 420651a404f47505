SELECT metric, coalesce(value, 0)::DOUBLE AS value
FROM (
    SELECT 'order_copies' AS metric, count(*)::DOUBLE AS value FROM order_feed
    UNION ALL SELECT 'copies_without_id', count(*) FROM order_feed WHERE id IS NULL
    UNION ALL SELECT 'orders', count(*) FROM {{order_shop_page}}
    UNION ALL SELECT 'orders_without_channel', count(*) FROM {{order_shop_page}} WHERE channel IS NULL
    UNION ALL SELECT 'orders_without_date', count(*) FROM {{order_shop_page}} WHERE date IS NULL
    UNION ALL SELECT 'variants', count(*) FROM {{variant_sku_dim}}
    UNION ALL SELECT 'regular_skus', count(*) FROM {{product_cost_scan}}
    UNION ALL SELECT 'combo_skus', count(*) FROM {{combo_cost}}
    UNION ALL SELECT 'costed_skus', count(*) FROM {{effective_cost}}
    UNION ALL SELECT 'fee_keys', count(*) FROM {{fees_by_key}}
    UNION ALL SELECT 'ads', count(*) FROM {{ad_lifetime}}
    UNION ALL SELECT 'daily_rows', count(*) FROM {{daily_pnl}}
    UNION ALL SELECT 'ledger_fee', sum(total_fee) FROM {{fees_by_key}}
    UNION ALL SELECT 'reported_fee', sum(total_fee) FROM {{daily_pnl}}
    UNION ALL SELECT 'social_spend', sum(spend) FROM {{ad_day_facts}}
    UNION ALL SELECT 'marketplace_spend', sum(spend) FROM {{ad_report_daily}}
)
