SELECT order_id, seq, name, status, financial_status, date, channel, shop_page,
    refund_value::DOUBLE AS refund_value, net_revenue::DOUBLE AS net_revenue
FROM {{current_orders}}
