SELECT date, channel, shop_page, sum(orders)::BIGINT AS orders, sum(sold)::DOUBLE AS before_refund,
    sum(refunded)::DOUBLE AS refund_amount, sum(sold - refunded)::DOUBLE AS gross_revenue
FROM (
    SELECT date, channel, shop_page, 1 AS orders, before_refund AS sold, 0 AS refunded
    FROM {{current_orders}}
    UNION ALL
    SELECT coalesce(refund_date, date), channel, shop_page, 0, 0, amount
    FROM {{dated_refunds}} WHERE amount <> 0
)
WHERE channel IS NOT NULL
GROUP BY ALL
