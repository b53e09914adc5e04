-- Every raw line, filled.
WITH
-- include: league.sql
SELECT row_no, game_id, team_id, team_abbreviation, team_city, player_id, player_name, start_position, remark,
       play_time, fg_pct, fgm, fga, fg3m, fg3a, ftm, fta, reb, ast, stl, blk, tov, pts
FROM line_rows
