SELECT order_id, date, channel, shop_page FROM {{current_orders}}
