SELECT dimension, value, count(*) AS orders
FROM (
    SELECT unnest(['status', 'financial_status', 'cancelled_on']) AS dimension,
        unnest([status, financial_status, if(cancelled_on <> '', 'set', 'unset')]) AS value
    FROM {{current_orders}}
)
GROUP BY ALL
