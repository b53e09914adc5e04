-- Every value of every source, as text. An extra row without a row_no keeps the columns of an empty source.
cells AS (
    SELECT 'teams' AS table_name, row_no, column_name, cell
    FROM (SELECT row_no, {kind: typeof(COLUMNS(* EXCLUDE row_no)), text: COLUMNS(* EXCLUDE row_no)::VARCHAR}
          FROM (FROM teams UNION ALL BY NAME SELECT NULL AS row_no))
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'players' AS table_name, row_no, column_name, cell
    FROM (SELECT row_no, {kind: typeof(COLUMNS(* EXCLUDE row_no)), text: COLUMNS(* EXCLUDE row_no)::VARCHAR}
          FROM (FROM players UNION ALL BY NAME SELECT NULL AS row_no))
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'games' AS table_name, row_no, column_name, cell
    FROM (SELECT row_no, {kind: typeof(COLUMNS(* EXCLUDE row_no)), text: COLUMNS(* EXCLUDE row_no)::VARCHAR}
          FROM (FROM games UNION ALL BY NAME SELECT NULL AS row_no))
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'games_details' AS table_name, row_no, column_name, cell
    FROM (SELECT row_no, {kind: typeof(COLUMNS(* EXCLUDE row_no)), text: COLUMNS(* EXCLUDE row_no)::VARCHAR}
          FROM (FROM games_details UNION ALL BY NAME SELECT NULL AS row_no))
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'ranking' AS table_name, row_no, column_name, cell
    FROM (SELECT row_no, {kind: typeof(COLUMNS(* EXCLUDE row_no)), text: COLUMNS(* EXCLUDE row_no)::VARCHAR}
          FROM (FROM ranking UNION ALL BY NAME SELECT NULL AS row_no))
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
)
