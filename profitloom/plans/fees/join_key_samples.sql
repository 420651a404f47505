SELECT side, (row_number() OVER (PARTITION BY side ORDER BY value))::INT AS position, value
FROM (
    SELECT 'order_name' AS side, name AS value FROM {{current_orders}} WHERE name <> ''
    UNION
    SELECT 'ledger_key', join_key FROM {{fees_by_key}}
)
QUALIFY position <= 15
