WITH refunds AS (
    SELECT order_id, refund,
        refund.id IS NULL
            OR refund_pos = min(refund_pos) OVER (PARTITION BY order_id, refund.id) AS is_first
    FROM {{dated_refunds}}
), lines AS (
    SELECT order_id, is_first,
        coalesce(try_cast(l.line_item.price AS DECIMAL(19, 4)), 0) AS price,
        price * coalesce(try_cast(l.quantity AS DECIMAL(19, 4)), 0) AS worth,
        coalesce(l.subtotal, l.total, l.line_price, l.total_price, l.amount) AS stated,
        coalesce(try_cast(l.subtotal AS DECIMAL(19, 4)), 0) AS subtotal
    FROM (SELECT *, unnest(refund.refund_line_items) AS l FROM refunds)
), parts AS (
    SELECT order_id, [
        worth, price, if(is_first, worth, 0),
        if(stated IS NULL, worth, coalesce(try_cast(stated AS DECIMAL(19, 4)), 0)), 0, subtotal
    ] AS amounts
    FROM lines
    UNION ALL
    SELECT order_id, [0, 0, 0, 0, coalesce(try_cast(stated AS DECIMAL(19, 4)), 0), 0]
    FROM (
        SELECT order_id, coalesce(refund.total_price, refund.amount, refund.refund_amount,
            refund.subtotal, refund.total) AS stated
        FROM refunds
    )
)
SELECT order_id, formula, sum(amount)::DOUBLE AS amount
FROM (SELECT order_id, unnest(amounts) AS amount, unnest(range(6)) AS formula_no FROM parts)
JOIN {{formula_names}} USING (formula_no)
GROUP BY ALL
