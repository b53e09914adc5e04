-- Each header against the first of its kind.
WITH
-- include: sources/drops.sql
, named AS (
    SELECT *, [lower(name) FOR name IN header] AS lowered,
           [name FOR name, place IN lowered IF list_position(lowered, name) = place] AS names
    FROM headers WHERE header IS NOT NULL
),
compared AS (
    SELECT *, first(names) OVER (PARTITION BY file_name ORDER BY header_row_no) AS expected FROM named
),
differences AS (
    SELECT *, [name FOR name IN names IF NOT list_contains(expected, name)] AS added,
           [name FOR name IN expected IF NOT list_contains(names, name)] AS lacking
    FROM compared
)
SELECT drop_id, file_name,
       coalesce(array_to_string(list_sort(added), ','), '') AS added_columns,
       coalesce(array_to_string(list_sort(lacking), ','), '') AS absent_columns,
       [name FOR name IN names IF list_contains(expected, name)]
           <> [name FOR name IN expected IF list_contains(names, name)] AS reordered,
       len(added) = 0 AS fits_table
FROM differences
