SELECT order_id, item_revenue::DOUBLE AS item_revenue, discount::DOUBLE AS discount,
    refund_value::DOUBLE AS refund_value, shipping_fee::DOUBLE AS shipping_fee, 0::DOUBLE AS tax,
    before_refund::DOUBLE AS before_refund, net_revenue::DOUBLE AS net_revenue,
    (net_revenue + shipping_fee)::DOUBLE AS total_revenue
FROM {{current_orders}}
