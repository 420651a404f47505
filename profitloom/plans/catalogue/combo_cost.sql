WITH RECURSIVE edges AS (
    SELECT b.*, coalesce(part.combo_rank < whole.combo_rank, false) AS nested, p.unit_cost AS listed
    FROM {{combo_bom_scan}} b
    JOIN {{combo_ranks}} whole ON whole.combo_sku = b.combo_sku
    LEFT JOIN {{combo_ranks}} part ON part.combo_sku = b.component_sku
    LEFT JOIN {{product_cost_scan}} p ON p.sku = b.component_sku
), chains AS (
    SELECT combo_sku, component_sku, qty_per AS units, nested, listed, 1 AS links FROM edges
    UNION ALL
    SELECT c.combo_sku, e.component_sku, c.units * e.qty_per, e.nested, e.listed, c.links + 1
    FROM chains c JOIN edges e ON c.nested AND e.combo_sku = c.component_sku
)
SELECT combo_sku, coalesce(sum(units * listed) FILTER (NOT nested), 0) AS unit_cost,
    count(component_sku) FILTER (links = 1) AS components,
    count(component_sku) FILTER (links = 1 AND NOT nested AND listed IS NULL) AS missing_components,
    max(links) AS depth
FROM chains
GROUP BY combo_sku
