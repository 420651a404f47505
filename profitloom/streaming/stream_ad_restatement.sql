SELECT date, channel, count(*) AS ads, round_even(round(100 * sum(spend), 4), 0) / 100 AS spend
FROM (
    SELECT * FROM {{typed_ad_copies}}
    WHERE ad_id IS NOT NULL
        AND (make_timestamp(epoch_us(fetched_at)) + INTERVAL 7 HOUR)::DATE <= date + 3
    QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY seq DESC) = 1
)
GROUP BY ALL
