-- The delivered files, as table expressions over drop_lines.
split_lines AS (
    SELECT *, row_number() OVER (PARTITION BY drop_id, file_name ORDER BY row_no) AS line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN
               [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
           END AS fields
    FROM drop_lines
),
headers AS (
    SELECT drop_id, file_name, row_no AS header_row_no, fields AS header FROM split_lines WHERE line_no = 1
),
readable_lines AS (
    SELECT row_no, drop_id, file_name, [lower(name) FOR name IN header] AS names,
           [CASE WHEN NOT list_contains(['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null',
                                         'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
                                         '-1.#QNAN'], field) THEN field END FOR field IN fields] AS texts,
           [CASE WHEN regexp_full_match(text, '[+-]?\d{1,18}') THEN try_cast(text AS BIGINT) END
            FOR text IN texts] AS integers,
           [CASE WHEN regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(text AS DOUBLE) END
            FOR text IN texts] AS numbers
    FROM split_lines JOIN headers USING (drop_id, file_name)
    WHERE line_no > 1 AND line_text <> '' AND len(fields) <= len(header)
)
