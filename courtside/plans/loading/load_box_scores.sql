-- The first valid line of each game and player.
WITH
-- include: league.sql
SELECT game_id, player_id, row_no, team_id, start_position, remark, play_time,
       fg_pct, fgm, fga, fg3m, fg3a, ftm, fta, reb, ast, stl, blk, tov, pts
FROM loaded_lines
