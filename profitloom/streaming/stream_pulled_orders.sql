WITH order_feed AS (SELECT * FROM {{feed_with_pull}})
SELECT order_id, page.seq, name, status, financial_status, date, channel, shop_page,
    refund_value::DOUBLE AS refund_value, net_revenue::DOUBLE AS net_revenue
FROM {{rerun current_orders}} o JOIN {{listed_records}} page ON page.landed = o.seq
