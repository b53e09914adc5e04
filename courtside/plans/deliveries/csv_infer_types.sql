-- The type of each delivered column.
WITH
-- include: sources/drops.sql
, header_fields AS (
    SELECT drop_id, file_name, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
    FROM headers
)
SELECT drop_id, file_name, column_no, column_name,
       CASE WHEN count(row_no) = 0 THEN 'string'
            WHEN count(integers[column_no]) = count(row_no) THEN 'long'
            WHEN count(numbers[column_no]) = count(texts[column_no]) THEN 'double'
            WHEN count(*) FILTER (lower(texts[column_no]) IN ('true', 'false')) = count(row_no) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(texts[column_no]) AS value_count, count(row_no) - count(texts[column_no]) AS missing_count
FROM header_fields LEFT JOIN readable_lines USING (drop_id, file_name)
GROUP BY drop_id, file_name, column_no, column_name
