SELECT * EXCLUDE (seq, fetched_at)
FROM {{typed_ad_copies}}
WHERE ad_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY seq DESC) = 1
