SELECT join_field, join_key, channel, if(count(order_id) = 0, 'orphan', 'shared') AS problem,
    count(order_id) AS matching_orders, total_fee, total_fee * (count(order_id) - 1) AS misstated_fee
FROM {{fees_by_key}} LEFT JOIN {{order_keys}} USING (join_field, join_key)
GROUP BY join_field, join_key, channel, total_fee
HAVING count(order_id) <> 1
