-- Every refund of every current order, with its own date if it has a readable one.
SELECT r.*, coalesce(processed.day, created.day) AS refund_date
FROM (
    SELECT order_id, date, channel, shop_page, unnest(refunds) AS refund,
        unnest(refund_amounts) AS amount, generate_subscripts(refunds, 1) - 1 AS refund_pos
    FROM {{current_orders}}
) r
LEFT JOIN {{readable_times}} processed ON processed.text = r.refund.processed_at
LEFT JOIN {{readable_times}} created ON created.text = r.refund.created_on
