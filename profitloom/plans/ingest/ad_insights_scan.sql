WITH ad_insights AS (SELECT * FROM {{pulled_insights}})
SELECT r.seq, pos, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, channel, date,
    spend, impressions, clicks, results,
    round_even(round(100 * spend / nullif(results, 0), 8), 0) / 100 AS cpa
FROM {{rerun typed_ad_copies}} a JOIN {{listed_records}} r ON r.landed = a.seq
