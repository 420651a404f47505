SELECT date_trunc('month', date)::DATE AS month, channel, within_days, count(*) AS orders,
    sum(sold)::DOUBLE AS before_refund, count(refunded) AS refunded_orders,
    coalesce(sum(refunded), 0) AS refund_amount,
    refund_amount / nullif(before_refund, 0) AS refund_share
FROM (
    SELECT o.order_id, date, channel, within_days, before_refund AS sold, sum(e.amount) AS refunded
    FROM (SELECT *, unnest([7, 30, 60, 365]) AS within_days FROM {{current_orders}}) o
    LEFT JOIN {{refund_events}} e ON e.order_id = o.order_id AND e.booked_date <= date + within_days
    WHERE date IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
GROUP BY 1, 2, 3
