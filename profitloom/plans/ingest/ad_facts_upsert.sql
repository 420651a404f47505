WITH fresh AS (
    SELECT * FROM {{ad_insights_scan}} WHERE ad_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY seq DESC, pos DESC) = 1
)
SELECT ad_id, date, if(old.spend IS NULL, 'inserted', 'replaced') AS action, f.campaign_name,
    f.channel, f.spend, f.impressions, f.clicks, f.results, old.spend AS previous_spend
FROM fresh f LEFT JOIN {{ad_day_facts}} old USING (ad_id, date)
UNION ALL
SELECT ad_id, date, 'kept', campaign_name, channel, spend, impressions, clicks, results, spend
FROM {{ad_day_facts}} ANTI JOIN fresh USING (ad_id, date)
