WITH RECURSIVE recipes AS (
    SELECT *, count(*) OVER (PARTITION BY combo_sku) AS parts
    FROM {{combo_bom_scan}} JOIN {{combo_ranks}} USING (combo_sku)
    QUALIFY min(qty_per) OVER (PARTITION BY combo_sku) > 0
), attempts AS (
    SELECT order_id, combo_sku,
        row_number() OVER (PARTITION BY order_id ORDER BY parts DESC, combo_rank) AS step
    FROM {{order_sku_basket}} JOIN recipes ON component_sku = sku
    GROUP BY order_id, combo_sku, parts, combo_rank
    HAVING count(*) = parts
), stock AS (
    SELECT order_id, 0::BIGINT AS step, NULL::VARCHAR AS combo_sku, 0::DOUBLE AS made, sku,
        quantity, revenue, 0::DOUBLE AS moved
    FROM {{order_sku_basket}}
    UNION ALL
    SELECT order_id, step, combo_sku, n, sku, quantity - coalesce(n * qty_per, 0),
        revenue - coalesce(revenue * n * qty_per / quantity, 0),
        coalesce(revenue * n * qty_per / quantity, 0)
    FROM (
        SELECT s.order_id, a.step, a.combo_sku, s.sku, s.quantity, s.revenue, r.qty_per,
            min(floor(round(greatest(s.quantity, 0) / r.qty_per, 9)))
                OVER (PARTITION BY s.order_id) AS n
        FROM stock s
        JOIN attempts a ON a.order_id = s.order_id AND a.step = s.step + 1
        LEFT JOIN recipes r ON r.combo_sku = a.combo_sku AND r.component_sku = s.sku
    )
)
SELECT order_id, 'combo' AS kind, combo_sku AS sku, made AS quantity, sum(moved) AS revenue
FROM stock WHERE made >= 1 GROUP BY order_id, combo_sku, made
UNION ALL
SELECT order_id, 'product', sku, quantity, revenue
FROM stock QUALIFY step = max(step) OVER (PARTITION BY order_id) AND quantity > 1e-9
