SELECT unnest(range(6)) AS formula_no,
    unnest(['price_times_qty', 'price_only', 'dedup_refund_id', 'line_fields', 'refund_fields',
        'subtotal_only']) AS formula
