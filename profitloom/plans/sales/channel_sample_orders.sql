SELECT DISTINCT ON (source_name) source_name AS channel, seq, id AS order_id, name, tags, note
FROM order_feed
ORDER BY source_name, seq
