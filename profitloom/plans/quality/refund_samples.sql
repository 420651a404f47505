SELECT (row_number() OVER (ORDER BY first_seq))::INT AS position, order_id, name, date,
    total_line_items_price, total_discounts, len(refunds)::INT AS refund_count,
    round_even(amount, 2) AS price_times_qty
FROM {{current_orders}}
JOIN {{control_days}} USING (date)
JOIN {{refund_formula_variants}} USING (order_id)
WHERE formula = 'price_times_qty'
QUALIFY position <= 15
