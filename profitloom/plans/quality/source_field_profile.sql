WITH objects AS (
    SELECT rtrim(endpoint, 's') AS scope, record FROM {{listed_records}} WHERE endpoint <> 'insights'
    UNION ALL
    SELECT 'variant', unnest(json_extract(record, '$.variants[*]'))
    FROM {{listed_records}} WHERE endpoint = 'products'
)
SELECT scope, key AS field, count(*) AS records, count(*) FILTER (type <> 'NULL') AS filled,
    CASE WHEN scope = 'order'
            AND regexp_matches(lower(key), 'discount|voucher|coupon|aff|commission|promo')
            THEN 'discount'
        WHEN scope = 'order' AND regexp_matches(lower(key),
            'location|shop|page|channel_id|referring|landing|pos_|store') THEN 'shop'
        WHEN scope = 'product'
            AND regexp_matches(lower(key), 'combo|component|bundle|child|item_id|included')
            THEN 'combo'
        WHEN scope = 'variant' AND regexp_matches(lower(key), 'cost|von|purchase|import|avg')
            THEN 'cost' END AS topic
FROM objects, LATERAL json_each(record)
WHERE json_type(record) = 'OBJECT'
GROUP BY scope, key
