-- The rejected lines.
-- uses: parsed_lines
SELECT file_name, line_number, source_table, reason, column_name, raw_line
FROM parsed_lines
WHERE is_first_delivery AND reason IS NOT NULL
