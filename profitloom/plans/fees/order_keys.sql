-- The usable name and number of every current order, one row each.
SELECT * FROM (
    SELECT order_id, unnest(['name', 'order_number']) AS join_field,
        unnest([name, order_number]) AS join_key
    FROM {{current_orders}}
)
WHERE join_key <> ''
