-- Each game's first row with two known teams.
WITH
-- include: league.sql
SELECT game_id, row_no, game_date_est, game_status_text, season, team_id_home, team_id_away, pts_home, pts_away,
       attendance
FROM loaded_games
