-- Every copy of a social ad's figures, typed and with its channel.
SELECT seq, fetched_at, ad_id,
    if(regexp_full_match(date_start, '\d{4}-\d\d-\d\d'), try_cast(date_start AS DATE), NULL) AS date,
    ad_name, adset_id, adset_name, campaign_id, campaign_name,
    if(regexp_matches(campaign_name, '(?i:instagram)|(^|[^A-Za-z0-9])[Ii][Gg]($|[^A-Za-z0-9])'),
        'instagram', 'facebook') AS channel,
    coalesce(try_cast(spend AS DECIMAL(19, 4)), 0)::DOUBLE AS spend,
    coalesce(try_cast(regexp_extract(impressions, '^\d{1,18}$') AS BIGINT), 0) AS impressions,
    coalesce(try_cast(regexp_extract(clicks, '^\d{1,18}$') AS BIGINT), 0) AS clicks,
    coalesce(list_sum([try_cast(a.value AS DECIMAL(19, 4)) FOR a IN actions]), 0)::DOUBLE AS results
FROM ad_insights
