SELECT order_id, latest.date, limited.seq AS limited_seq, latest.seq AS current_seq,
    limited.net_revenue::DOUBLE AS limited_net, latest.net_revenue::DOUBLE AS current_net,
    (limited.net_revenue - latest.net_revenue)::DOUBLE AS overstated
FROM {{order_copies}} limited JOIN {{current_orders}} latest USING (order_id)
WHERE limited.seq = latest.first_seq OR limited.date IS NULL
    OR limited.date >= (make_timestamp(epoch_us(limited.fetched_at)) + INTERVAL 7 HOUR)::DATE - 60
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY limited.seq DESC) = 1 AND overstated <> 0
