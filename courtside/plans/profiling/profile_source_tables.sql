-- The type and the missing values of every source column.
WITH
-- include: plans/profiling/cells.sql
SELECT table_name, column_name,
       CASE cell.kind WHEN 'BIGINT' THEN 'long' WHEN 'VARCHAR' THEN 'string' ELSE lower(cell.kind) END AS data_type,
       count(row_no) AS row_count,
       count(row_no) FILTER (cell.text IS NULL OR cell.kind = 'DOUBLE' AND cell.text LIKE '%nan') AS missing_count,
       row_count - missing_count AS filled_count
FROM cells GROUP BY table_name, column_name, data_type
