SELECT rule_set, level, channel, campaign_id, campaign_name, adset_id, adset_name, ad_id, spend,
    [replace(reason, ',', '.') FOR reason IN [
        if(clicks > 0 AND cpc > cpc_max, format('CPC {:,}đ > ngưỡng {:,}đ',
            round_even(cpc, 0)::BIGINT, round_even(cpc_max, 0)::BIGINT), NULL),
        if(cpa > cpa_max, format('CPA {:,}đ > ngưỡng {:,}đ',
            round_even(cpa, 0)::BIGINT, round_even(cpa_max, 0)::BIGINT), NULL),
        if(impressions > 0 AND ctr < ctr_min,
            format('CTR {:.2f}% < ngưỡng {:.2f}%', ctr, ctr_min), NULL),
        if(results = 0 AND spend > spend_no_result_threshold,
            format('Đã chi {:,}đ nhưng chưa có kết quả nào', round_even(spend, 0)::BIGINT), NULL)
    ] IF reason IS NOT NULL] AS violation_reasons
FROM (
    SELECT *, unnest((SELECT list(r) FROM ad_rules r), recursive := true)
    FROM (
        SELECT 'ad' AS level, * FROM {{ad_lifetime}}
        UNION ALL BY NAME
        SELECT * FROM {{ad_hierarchy_rollup}} WHERE level = 'adset'
    )
)
WHERE len(violation_reasons) > 0
