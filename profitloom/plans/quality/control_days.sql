SELECT report_date AS date, sum(order_count)::BIGINT AS control_orders,
    sum(item_revenue) - sum(discount) AS control_sold, sum(refund_value) AS control_refunded,
    sum(net_revenue) AS control_kept
FROM control_totals
GROUP BY report_date
