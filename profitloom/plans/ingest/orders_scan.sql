WITH order_feed AS (SELECT * REPLACE (seq AS id), id AS own_id FROM {{pulled_orders}})
SELECT r.seq, pos, own_id AS order_id, name, order_number, created_on, source_name, tags, status,
    item_revenue::DOUBLE AS item_revenue, discount::DOUBLE AS discount,
    refund_value::DOUBLE AS refund_value, shipping_fee::DOUBLE AS shipping_fee,
    coalesce(len(line_items), 0)::INT AS line_count,
    coalesce(list_sum([try_cast(l.quantity AS DECIMAL(19, 4)) FOR l IN line_items]), 0)::DOUBLE AS units
FROM {{rerun order_copies}} o JOIN {{listed_records}} r ON r.landed = o.seq
