-- The pulled social ad figures, shaped like the stored ones.
SELECT landed AS seq, fetched_at, unnest(json_transform(record, '{
    "ad_id": "VARCHAR", "ad_name": "VARCHAR", "adset_id": "VARCHAR", "adset_name": "VARCHAR",
    "campaign_id": "VARCHAR", "campaign_name": "VARCHAR", "date_start": "VARCHAR",
    "spend": "VARCHAR", "impressions": "VARCHAR", "clicks": "VARCHAR",
    "actions": [{"action_type": "VARCHAR", "value": "VARCHAR"}]}'))
FROM {{listed_records}}
WHERE endpoint = 'insights'
