SELECT ad_id, latest.ad_name, earliest.adset_id, earliest.adset_name, earliest.campaign_id,
    latest.campaign_name, latest.channel, spend, impressions, clicks, results,
    coalesce(round_even(round(1e4 * clicks / nullif(impressions, 0), 8), 0) / 100, 0) AS ctr,
    coalesce(round_even(round(100 * spend / nullif(clicks, 0), 8), 0) / 100, 0) AS cpc,
    round_even(round(100 * spend / nullif(results, 0), 8), 0) / 100 AS cpa
FROM (
    SELECT ad_id, first(f ORDER BY date) AS earliest,
        coalesce(last(f ORDER BY date) FILTER (ad_name <> ''), first(f ORDER BY date)) AS latest,
        sum(spend) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        sum(results) AS results
    FROM {{ad_day_facts}} f GROUP BY ad_id
)
