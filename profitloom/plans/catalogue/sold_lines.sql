-- Every line of every current order, with its SKU if the variant is known.
SELECT order_id, pos, l.variant_id AS variant_id, sku, l.title AS title,
    coalesce(try_cast(l.quantity AS DECIMAL(19, 4)), 0) AS units,
    units * coalesce(try_cast(l.price AS DECIMAL(19, 4)), 0) AS worth
FROM (
    SELECT order_id, unnest(line_items) AS l, generate_subscripts(line_items, 1) AS pos
    FROM {{current_orders}}
)
LEFT JOIN {{variant_sku_dim}} v ON v.variant_id = l.variant_id
