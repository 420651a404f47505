SELECT order_id, fee_name, sum(amount) AS amount
FROM {{order_keys}} JOIN {{fee_routing}} USING (join_field, join_key)
GROUP BY ALL
