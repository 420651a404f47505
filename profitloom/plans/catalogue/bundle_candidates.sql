WITH items AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) / count(DISTINCT order_id) OVER () AS share,
        count(DISTINCT order_id) OVER () AS baskets
    FROM {{order_sku_basket}} WHERE sku <> '' AND quantity > 0
), pairs AS (
    SELECT order_id, a.sku AS sku_1, b.sku AS sku_2, a.baskets * a.share * b.share AS expected
    FROM items a JOIN items b USING (order_id) WHERE a.sku < b.sku
    QUALIFY count(*) OVER (PARTITION BY a.sku, b.sku) >= 10
), sets AS (
    SELECT [sku_1, sku_2] AS skus, expected FROM pairs
    UNION ALL
    SELECT [sku_1, sku_2, sku], expected * share FROM pairs JOIN items USING (order_id)
    WHERE sku > sku_2
), recipes AS (
    SELECT DISTINCT list(component_sku ORDER BY component_sku) AS skus, true AS listed
    FROM {{combo_bom_scan}} GROUP BY combo_sku
)
SELECT skus[1] AS sku_1, skus[2] AS sku_2, skus[3] AS sku_3, count(*) AS orders,
    count(*) / min(expected) AS lift, count(listed) > 0 AS has_combo
FROM sets LEFT JOIN recipes USING (skus)
GROUP BY skus
HAVING count(*) >= 10
