SELECT order_id, replace(fullkey[3:], '"', '') AS path,
    if(type = 'DOUBLE', regexp_replace(atom ->> '$', '\.0$', ''), atom ->> '$') AS value
FROM (
    SELECT try_cast(record ->> 'id' AS BIGINT) AS order_id, record
    FROM {{listed_records}} WHERE endpoint = 'orders' AND order_id IS NOT NULL
    QUALIFY landed = max(landed) OVER (PARTITION BY order_id)
), LATERAL json_tree(record)
WHERE (atom ->> '$') <> ''
