SELECT date,
    round_even(sold, 2) AS computed_before_refund,
    round_even(control_sold::DOUBLE, 2) AS control_before_refund,
    round_even(sold - control_sold, 2) AS diff_before_refund,
    round_even(refunded, 2) AS computed_refund,
    round_even(control_refunded::DOUBLE, 2) AS control_refund,
    round_even(refunded - control_refunded, 2) AS diff_refund,
    round_even(sold - refunded, 2) AS computed_net,
    round_even(control_kept::DOUBLE, 2) AS control_net,
    round_even(sold - refunded - control_kept, 2) AS diff_net
FROM (
    SELECT *,
        (SELECT coalesce(sum(before_refund), 0)::DOUBLE FROM {{current_orders}} o
            WHERE o.date = c.date) AS sold,
        (SELECT coalesce(sum(amount), 0) FROM {{refund_events}} WHERE booked_date = c.date) AS refunded
    FROM {{control_days}} c
)
