-- The game and box-score rows that are not loaded.
WITH
-- include: league.sql
SELECT 'games' AS table_name, r.row_no, r.game_id,
       CASE WHEN r.team_id_home IN (SELECT team_id FROM team_rows)
                 AND r.team_id_away IN (SELECT team_id FROM team_rows) THEN 'repeated_key'
            ELSE 'unknown_team' END AS reason,
       kept.row_no AS kept_row_no
FROM game_rows r LEFT JOIN loaded_games kept USING (game_id)
WHERE r.row_no IS DISTINCT FROM kept.row_no
UNION ALL
SELECT 'games_details', r.row_no, r.game_id,
       CASE WHEN r.game_id NOT IN (SELECT game_id FROM loaded_games) THEN 'unknown_game'
            WHEN r.team_id NOT IN (SELECT team_id FROM team_rows) THEN 'unknown_team'
            ELSE 'repeated_key' END,
       kept.row_no
FROM line_rows r LEFT JOIN loaded_lines kept USING (game_id, player_id)
WHERE r.row_no IS DISTINCT FROM kept.row_no
