SELECT unnest(range(5)) AS policy_no,
    unnest(['no_filter', 'status_cancelled_only', 'cancelled_on_only', 'status_or_cancelled_on',
        'financial_status_voided_only']) AS policy
