-- The keys with several rows, and their number of versions.
WITH
-- include: league.sql
, versions AS (
    SELECT 'teams' AS table_name, team_id AS key_1, 0::BIGINT AS key_2, copies
    FROM (SELECT * EXCLUDE row_no, list(row_no) AS copies FROM team_rows GROUP BY ALL)
    UNION ALL
    SELECT 'games', game_id, 0, copies
    FROM (SELECT * EXCLUDE row_no, list(row_no) AS copies FROM game_rows GROUP BY ALL)
    UNION ALL
    SELECT 'games_details', game_id, player_id, copies
    FROM (SELECT * EXCLUDE row_no, list(row_no) AS copies FROM line_rows GROUP BY ALL)
)
SELECT table_name, key_1, key_2, sum(len(copies))::BIGINT AS row_count, count(*) AS version_count,
       min(list_min(copies)) AS first_row_no, max(list_max(copies)) AS last_row_no
FROM versions GROUP BY ALL HAVING row_count > 1
