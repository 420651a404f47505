SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM {{pulled_orders}}
