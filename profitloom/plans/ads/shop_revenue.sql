-- Lifetime revenue after refunds per channel and shop.
SELECT channel, shop_page, sum(net_revenue)::DOUBLE AS revenue FROM {{current_orders}} GROUP BY ALL
