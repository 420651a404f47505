WITH ad_insights AS (SELECT * FROM {{pulled_insights}})
SELECT * FROM {{rerun stream_ad_restatement}}
