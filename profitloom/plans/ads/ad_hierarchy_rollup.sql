SELECT *,
    coalesce(round_even(round(1e4 * clicks / nullif(impressions, 0), 8), 0) / 100, 0) AS ctr,
    coalesce(round_even(round(100 * spend / nullif(clicks, 0), 8), 0) / 100, 0) AS cpc,
    round_even(round(100 * spend / nullif(results, 0), 8), 0) / 100 AS cpa
FROM (
    SELECT level, channel,
        if(level <> 'channel', campaign_id, NULL) AS campaign_id,
        if(level <> 'channel', campaign_name, NULL) AS campaign_name,
        if(level = 'adset', adset_id, NULL) AS adset_id,
        if(level = 'adset', adset_name, NULL) AS adset_name,
        sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        sum(results) AS results
    FROM (SELECT *, unnest(['channel', 'campaign', 'adset']) AS level FROM {{ad_lifetime}})
    GROUP BY ALL
)
