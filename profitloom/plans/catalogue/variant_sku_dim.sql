SELECT v.id AS variant_id, coalesce(v.sku, '') AS sku
FROM (SELECT seq, unnest(variants) AS v, generate_subscripts(variants, 1) AS pos FROM product_feed)
WHERE v.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY seq DESC, pos DESC) = 1
