WITH order_feed AS (SELECT * FROM {{feed_with_pull}})
SELECT order_id,
    CASE WHEN seq NOT IN (SELECT seq FROM {{pulled_orders}}) THEN 'kept'
        WHEN first_seq IN (SELECT seq FROM {{pulled_orders}}) THEN 'inserted'
        ELSE 'replaced' END AS action,
    name, status, date, channel, shop_page, coalesce(len(line_items), 0)::INT AS line_count,
    refund_value::DOUBLE AS refund_value, net_revenue::DOUBLE AS net_revenue
FROM {{rerun current_orders}}
