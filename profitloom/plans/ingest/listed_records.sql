-- Every object in a good page. `landed` orders them after all stored rows.
SELECT *, 4000000000000000000 + row_number() OVER (ORDER BY seq, pos) AS landed
FROM (
    SELECT seq, fetched_at, endpoint, unnest(items) AS record,
        (generate_subscripts(items, 1) - 1)::INT AS pos
    FROM (SELECT *, json_extract(listed, '$[*]') AS items FROM {{checked_pages}} WHERE status = 'ok')
)
WHERE json_type(record) = 'OBJECT'
