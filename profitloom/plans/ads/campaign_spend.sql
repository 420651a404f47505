SELECT *,
    coalesce(round_even(round(1e4 * clicks / nullif(impressions, 0), 8), 0) / 100, 0) AS ctr,
    coalesce(round_even(round(100 * spend / nullif(clicks, 0), 8), 0) / 100, 0) AS cpc,
    sum(spend) OVER () AS total_spend
FROM (
    SELECT campaign_id, last(campaign_name ORDER BY date, ad_id) AS campaign_name, sum(spend) AS spend,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM {{ad_day_facts}} GROUP BY campaign_id
)
