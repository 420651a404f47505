SELECT date, day_rank, diff_net,
    (row_number() OVER (PARTITION BY date ORDER BY first_seq))::INT AS position,
    order_id, name, order_number, created_on, status, cancelled_on,
    item_revenue::DOUBLE AS item_revenue, discount::DOUBLE AS discount,
    round_even(before_refund::DOUBLE, 2) AS before_refund,
    round_even(refund_value::DOUBLE, 2) AS refund_value,
    coalesce(len([amount FOR amount IN refund_amounts IF amount <> 0]), 0) AS refund_count
FROM {{recon_worst_days}} JOIN {{current_orders}} USING (date)
QUALIFY position <= 150
