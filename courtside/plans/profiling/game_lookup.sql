-- The first five lines of the game that has the most.
WITH
-- include: league.sql
SELECT row_no, game_id, team_id, player_id, player_name, pts, reb, ast FROM line_rows
WHERE game_id = (SELECT game_id FROM line_rows WHERE game_id <> 0
                 GROUP BY game_id ORDER BY count(*) DESC, game_id LIMIT 1)
ORDER BY row_no LIMIT 5
