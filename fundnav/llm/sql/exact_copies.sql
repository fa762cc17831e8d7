SELECT
    doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW best_first AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
