SELECT date_trunc('month', date)::DATE AS month, channel, shop_page, count(*) AS orders,
    count(*) FILTER (has_fee_data) AS settled_orders, sum(before_refund)::DOUBLE AS before_refund,
    sum(before_refund_recorded) AS revenue_recorded
FROM {{current_orders}} JOIN {{order_fees}} USING (order_id)
WHERE channel IS NOT NULL
GROUP BY ALL
