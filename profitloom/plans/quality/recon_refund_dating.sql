SELECT dating, round_even(coalesce(sum(computed), 0), 2) AS computed_total,
    round_even(coalesce(sum(control_refunded), 0)::DOUBLE, 2) AS control_total,
    round_even(coalesce(sum(coalesce(computed, 0) - control_refunded), 0), 2) AS diff_total,
    round_even(coalesce(sum(abs(coalesce(computed, 0) - control_refunded)), 0), 2) AS sum_abs_diff
FROM (VALUES ('order_date'), ('refund_date')) datings(dating)
LEFT JOIN {{control_days}} ON true
LEFT JOIN (
    SELECT dating, day AS date, sum(subtotal)::DOUBLE AS computed
    FROM (
        SELECT unnest(['order_date', 'refund_date']) AS dating, unnest([date, refund_date]) AS day,
            list_sum([try_cast(l.subtotal AS DECIMAL(19, 4)) FOR l IN refund.refund_line_items])
                AS subtotal
        FROM {{dated_refunds}}
    )
    GROUP BY ALL
) USING (dating, date)
GROUP BY dating
