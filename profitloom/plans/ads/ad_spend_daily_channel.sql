SELECT date, channel, round_even(round(100 * sum(f.spend), 4), 0) / 100 AS spend, d.spend AS day_spend
FROM {{ad_day_facts}} f JOIN {{ad_spend_daily}} d USING (date)
GROUP BY date, channel, d.spend
