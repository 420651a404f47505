-- The pulled orders, shaped like the stored feed.
SELECT landed AS seq, fetched_at, unnest(json_transform(record, '{
    "id": "BIGINT", "name": "VARCHAR", "order_number": "VARCHAR", "created_on": "VARCHAR",
    "source_name": "VARCHAR", "tags": "VARCHAR", "status": "VARCHAR", "financial_status": "VARCHAR",
    "total_line_items_price": "VARCHAR", "total_discounts": "VARCHAR",
    "line_items": [{"variant_id": "BIGINT", "title": "VARCHAR", "quantity": "VARCHAR",
        "price": "VARCHAR"}],
    "shipping_lines": [{"price": "VARCHAR"}],
    "refunds": [{"id": "BIGINT", "processed_at": "VARCHAR", "created_on": "VARCHAR",
        "refund_line_items": [{"subtotal": "VARCHAR", "quantity": "VARCHAR",
            "line_item": {"price": "VARCHAR"}}]}]}'))
FROM {{listed_records}}
WHERE endpoint = 'orders'
