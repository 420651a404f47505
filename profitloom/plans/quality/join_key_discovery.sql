WITH documents AS (
    SELECT regexp_replace(document_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS key
    FROM expense_rows WHERE document_code IS NOT NULL AND source IN ('shopee', 'tiktokshop', 'lazada')
), numbers AS (
    SELECT unnest([digits, coalesce(nullif(ltrim(digits, '0'), ''), '0')]) AS key
    FROM (
        SELECT regexp_extract(reference, '[0-9]+$') AS digits FROM expense_rows
        WHERE document_code IS NOT NULL AND digits <> ''
            AND source IN ('facebook', 'instagram', 'zalo', 'zalo-oa', 'admin', 'pos', 'other', 'web')
    )
), leaves AS (
    SELECT path, regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text,
        coalesce(trunc(try_cast(value AS DECIMAL(18, 4)))::BIGINT::VARCHAR, '') AS whole
    FROM {{order_leaf_table}}
), points AS (
    SELECT 'document' AS family, path, (text IN (FROM documents))::INT AS points FROM leaves
    UNION ALL
    SELECT 'reference', path, (text IN (FROM numbers))::INT + (whole IN (FROM numbers))::INT FROM leaves
)
SELECT family,
    (row_number() OVER (PARTITION BY family ORDER BY sum(points) DESC, path))::INT AS position,
    path, sum(points)::BIGINT AS score, count(*) AS matched_leaves
FROM points
WHERE points > 0
GROUP BY family, path
QUALIFY position <= 20
