-- The delivered lines that cannot be read.
WITH
-- include: sources/drops.sql
SELECT row_no, drop_id, file_name, line_no,
       CASE WHEN header IS NULL THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason,
       line_text
FROM split_lines JOIN headers USING (drop_id, file_name)
WHERE line_no > 1 AND line_text <> '' AND reason IS NOT NULL
