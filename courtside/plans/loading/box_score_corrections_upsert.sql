-- The last valid line of each game and player, compared with the first.
WITH
-- include: league.sql
, latest AS (
    SELECT *, count(*) OVER versions AS version_count FROM valid_lines
    WINDOW versions AS (PARTITION BY game_id, player_id)
    QUALIFY row_no = max(row_no) OVER versions
)
SELECT game_id, player_id, l.row_no, l.team_id, l.pts, l.reb, l.ast, version_count,
       (l.team_id, l.pts, l.reb, l.ast) <> (f.team_id, f.pts, f.reb, f.ast) AS changed
FROM latest l JOIN loaded_lines f USING (game_id, player_id)
