SELECT campaign_name, channel, sum(spend) AS spend FROM {{ad_day_facts}} GROUP BY ALL
