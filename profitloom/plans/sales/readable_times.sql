-- Every readable time in the feed, with its date at UTC+7.
SELECT text, (try_cast(left(text, 19) AS TIMESTAMP) + to_minutes(420 - zone_minutes))::DATE AS day
FROM (
    SELECT text, regexp_extract(text, '[+-]\d\d:\d\d$') AS shift,
        coalesce(try_cast(shift[1:3] AS INT) * 60 + try_cast(shift[1] || shift[5:6] AS INT), 0)
            AS zone_minutes
    FROM (
        SELECT created_on AS text FROM order_feed
        UNION
        SELECT unnest([r.processed_at, r.created_on])
        FROM (SELECT unnest(refunds) AS r FROM order_feed)
    )
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
)
