SELECT *, revenue - cogs AS gross_margin_amount,
    coalesce(round_even(round(1000 * gross_margin_amount / nullif(revenue, 0), 9), 0) / 10, 0)
        AS gross_margin_pct
FROM (
    SELECT date, channel, shop_page,
        if(kind = 'combo', coalesce(combo_name, 'Combo ' || sku), title) AS product, sku,
        sum(r.quantity) AS quantity, sum(r.revenue) AS revenue,
        sum(r.quantity * coalesce(unit_cost, 0)) AS cogs
    FROM {{combo_reassembly}} r
    JOIN {{order_shop_page}} USING (order_id)
    LEFT JOIN {{order_sku_basket}} USING (order_id, sku)
    LEFT JOIN {{effective_cost}} USING (sku)
    LEFT JOIN {{combo_name_dim}} ON combo_sku = sku
    WHERE channel IS NOT NULL
    GROUP BY ALL
)
