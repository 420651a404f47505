SELECT variant_id, sku, reason, count(*) AS line_count, count(DISTINCT order_id) AS orders,
    sum(units)::DOUBLE AS quantity, sum(worth)::DOUBLE AS revenue
FROM (
    SELECT *, CASE WHEN variant_id IS NULL THEN 'no_variant' WHEN sku IS NULL THEN 'unknown_variant'
        WHEN sku = '' THEN 'no_sku' WHEN unit_cost IS NULL THEN 'no_cost'
        WHEN unit_cost = 0 THEN 'zero_cost' END AS reason
    FROM {{sold_lines}} LEFT JOIN {{effective_cost}} USING (sku)
)
WHERE reason IS NOT NULL
GROUP BY ALL
