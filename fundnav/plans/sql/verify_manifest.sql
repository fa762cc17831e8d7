-- Each delivery against its manifest entry.
-- uses: delivered_lines
WITH files AS (
    SELECT file_name, file_id, sha256(content) AS checksum,
           (SELECT count(*) FROM delivered_lines l WHERE l.file_id = f.file_id) AS actual_rows
    FROM landing_files f
)
SELECT file_name, file_id, row_count AS declared_rows, actual_rows,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN m.source_table IS NULL THEN 'unlisted'
            WHEN row_count IS DISTINCT FROM actual_rows THEN 'row_count_mismatch'
            WHEN lower(m.sha256) IS DISTINCT FROM checksum THEN 'checksum_mismatch'
            ELSE 'ok' END AS status,
       rank() OVER (PARTITION BY file_name ORDER BY file_id) > 1 AS is_redelivery
FROM files FULL JOIN (SELECT DISTINCT * FROM landing_manifest) m USING (file_name)
