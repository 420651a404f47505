SELECT seq, p.endpoint, status, count(record) AS records,
    count(record) - count(record ->> if(p.endpoint = 'insights', 'ad_id', 'id')) AS missing_ids
FROM {{checked_pages}} p LEFT JOIN {{listed_records}} USING (seq)
GROUP BY seq, p.endpoint, status
