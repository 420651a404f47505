WITH RECURSIVE chains AS (
    SELECT combo_sku, component_sku, qty_per AS units, [combo_sku] AS visited FROM {{combo_bom_scan}}
    UNION ALL
    SELECT c.combo_sku, b.component_sku, c.units * b.qty_per, list_append(c.visited, b.combo_sku)
    FROM chains c JOIN {{combo_bom_scan}} b ON b.combo_sku = c.component_sku
    WHERE NOT list_contains(c.visited, c.component_sku)
), combos AS (
    SELECT combo_sku, coalesce(bool_or(list_contains(visited, component_sku)), false) AS cyclic
    FROM chains GROUP BY combo_sku
), leaves AS (
    SELECT combo_sku, component_sku AS leaf_sku, sum(units) AS units, max(len(visited))::INT AS depth
    FROM chains WHERE component_sku NOT IN (SELECT combo_sku FROM combos) GROUP BY ALL
)
SELECT c.combo_sku, leaf_sku,
    CASE WHEN cyclic THEN 'cyclic' WHEN leaf_sku IS NULL THEN 'empty' ELSE 'ok' END AS status,
    units, depth
FROM combos c LEFT JOIN leaves l ON l.combo_sku = c.combo_sku AND NOT c.cyclic
