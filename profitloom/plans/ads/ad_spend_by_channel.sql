SELECT channel, sum(spend) AS spend FROM {{ad_lifetime}} GROUP BY channel
