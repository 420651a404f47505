SELECT join_field, join_key, fee_name, sum(amount) AS amount FROM {{fee_routing}} GROUP BY ALL
