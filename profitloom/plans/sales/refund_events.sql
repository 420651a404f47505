SELECT order_id, refund_pos::INT AS refund_pos, refund.id AS refund_id, refund_date,
    coalesce(refund_date, date) AS booked_date, amount::DOUBLE AS amount
FROM {{dated_refunds}}
WHERE amount <> 0
