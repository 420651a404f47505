SELECT sku, coalesce(o.unit_cost, c.unit_cost, p.unit_cost) AS unit_cost,
    CASE WHEN o.unit_cost IS NOT NULL THEN 'override' WHEN c.unit_cost IS NOT NULL THEN 'combo'
        ELSE 'regular' END AS origin
FROM {{product_cost_scan}} p
FULL JOIN (SELECT combo_sku AS sku, unit_cost FROM {{combo_cost}}) c USING (sku)
FULL JOIN {{cost_override_scan}} o USING (sku)
