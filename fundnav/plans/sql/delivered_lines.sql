-- Each non-empty line after the header of each delivery.
SELECT file_id, file_name, source_table, extracted_at, line_number,
       if(suffix(line, chr(13)), regexp_replace(line, '\r$', ''), line) AS raw_line
FROM (
    SELECT * EXCLUDE lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT * EXCLUDE content, string_split(content, chr(10)) AS lines FROM landing_files)
)
WHERE line_number > 1 AND raw_line <> ''
