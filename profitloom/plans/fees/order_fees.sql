SELECT order_id,
    sum(f.total_fee) FILTER (join_field = 'name') AS fee_by_name,
    sum(f.total_fee) FILTER (join_field = 'order_number') AS fee_by_number,
    coalesce(sum(f.total_fee), 0) AS total_fee,
    count(f.total_fee) > 0 AS has_fee_data,
    if(has_fee_data, net_revenue, 0)::DOUBLE AS revenue_recorded,
    if(has_fee_data, before_refund, 0)::DOUBLE AS before_refund_recorded
FROM {{current_orders}}
LEFT JOIN {{order_keys}} USING (order_id)
LEFT JOIN {{fees_by_key}} f USING (join_field, join_key)
GROUP BY order_id, net_revenue, before_refund
