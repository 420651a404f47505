SELECT order_id, code AS sku,
    coalesce(nullif(first(title ORDER BY pos), ''), nullif(code, ''), '(không tên)') AS title,
    sum(units)::DOUBLE AS quantity, sum(worth)::DOUBLE AS revenue
FROM (SELECT *, coalesce(sku, '') AS code FROM {{sold_lines}})
GROUP BY order_id, code
