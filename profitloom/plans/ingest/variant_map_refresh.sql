WITH product_feed AS (
    SELECT landed AS seq,
        unnest(json_transform(record, '{"variants": [{"id": "BIGINT", "sku": "VARCHAR"}]}'))
    FROM {{listed_records}} WHERE endpoint = 'products'
), reloaded AS (
    SELECT * FROM {{rerun variant_sku_dim}}
    UNION ALL
    SELECT * FROM {{variant_sku_dim}}
    WHERE NOT EXISTS (FROM {{checked_pages}} WHERE endpoint = 'products' AND status = 'ok')
)
SELECT variant_id, old.sku AS old_sku, reloaded.sku AS new_sku,
    CASE WHEN old_sku = new_sku THEN 'same' WHEN old_sku <> new_sku THEN 'changed'
        WHEN old_sku IS NULL THEN 'added' ELSE 'removed' END AS change
FROM {{variant_sku_dim}} old FULL JOIN reloaded USING (variant_id)
