SELECT scope AS join_field, count(join_key) AS ledger_keys, count(found) AS matched,
    round_even(1000 * matched / nullif(ledger_keys, 0), 0) / 10 AS match_rate,
    coalesce(sum(total_fee), 0) AS ledger_fee
FROM (VALUES ('name'), ('order_number'), ('all')) scopes(scope)
LEFT JOIN (
    SELECT * FROM {{fees_by_key}}
    LEFT JOIN (SELECT DISTINCT join_field, join_key, true AS found FROM {{order_keys}})
        USING (join_field, join_key)
) ledger ON scope IN (ledger.join_field, 'all')
GROUP BY scope
