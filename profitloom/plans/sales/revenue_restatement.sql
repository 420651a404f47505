WITH known_at_close AS (
    SELECT * FROM order_feed WHERE epoch_us(fetched_at) < epoch_us(TIMESTAMP '2026-06-30 17:00:00')
), closed AS (
    WITH order_feed AS (SELECT * FROM known_at_close) SELECT * FROM {{rerun daily_sales_refunds}}
)
SELECT * FROM (
    SELECT date, channel, shop_page,
        coalesce(closed.orders, 0) AS closed_orders, coalesce(latest.orders, 0) AS current_orders,
        coalesce(closed.gross_revenue, 0) AS closed_revenue,
        coalesce(latest.gross_revenue, 0) AS current_revenue,
        current_revenue - closed_revenue AS revenue_change
    FROM closed FULL JOIN {{daily_sales_refunds}} latest USING (date, channel, shop_page)
)
WHERE date <= DATE '2026-06-30' AND (closed_orders <> current_orders OR revenue_change <> 0)
