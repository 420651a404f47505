SELECT order_id, date, channel, shop_page, net_revenue::DOUBLE AS gross_revenue, total_fee,
    has_fee_data, cogs, gross_revenue - total_fee - cogs AS margin_before_ads,
    margin_before_ads < 0 AS is_loss
FROM {{current_orders}} JOIN {{order_fees}} USING (order_id) JOIN {{order_cogs}} USING (order_id)
