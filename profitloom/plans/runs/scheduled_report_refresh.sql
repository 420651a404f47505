WITH insights_with_pull AS (
    SELECT * FROM ad_insights UNION ALL BY NAME SELECT * FROM {{pulled_insights}}
)
SELECT * FROM (
    WITH order_feed AS (SELECT * FROM {{feed_with_pull}}),
        ad_insights AS (SELECT * FROM insights_with_pull),
        product_feed AS (
            SELECT 0 AS seq, [{'id': variant_id, 'sku': new_sku}] AS variants
            FROM {{variant_map_refresh}} WHERE new_sku IS NOT NULL
        )
    SELECT * FROM {{rerun daily_pnl}}
)
