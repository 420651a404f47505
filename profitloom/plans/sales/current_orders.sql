-- The last copy of each order, and when its first copy landed.
SELECT *, min(seq) OVER (PARTITION BY id) AS first_seq
FROM {{order_copies}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
