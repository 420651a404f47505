SELECT order_id, count(pos) AS line_count, count(pos) - count(unit_cost) AS uncosted_lines,
    coalesce(sum(unit_cost * units), 0) AS cogs
FROM {{current_orders}}
LEFT JOIN {{sold_lines}} USING (order_id)
LEFT JOIN {{effective_cost}} USING (sku)
GROUP BY order_id
