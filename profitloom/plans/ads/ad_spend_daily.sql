SELECT date, sum(spend) AS spend FROM {{ad_day_facts}} GROUP BY date
