SELECT order_id, total_fee, has_fee_data FROM {{order_fees}}
