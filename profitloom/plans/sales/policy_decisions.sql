-- Whether each cancellation policy keeps each current order.
SELECT *,
    unnest(range(5)) AS policy_no,
    unnest([
        true,
        status IS DISTINCT FROM 'cancelled',
        coalesce(cancelled_on, '') = '',
        status IS DISTINCT FROM 'cancelled' AND coalesce(cancelled_on, '') = '',
        financial_status IS DISTINCT FROM 'voided'
    ]) AS kept
FROM {{current_orders}}
