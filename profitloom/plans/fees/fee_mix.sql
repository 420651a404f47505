SELECT date, channel, shop_page, fee_name, count(*) AS orders, sum(amount) AS amount
FROM {{order_fee_breakdown}} JOIN {{order_shop_page}} USING (order_id)
WHERE channel IS NOT NULL
GROUP BY ALL
