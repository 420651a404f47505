SELECT order_id, date, channel, shop_page, net_revenue::DOUBLE AS net_revenue
FROM {{current_orders}}
WHERE date >= DATE '2026-07-31' - 60
