-- Each team's first row, filled.
WITH
-- include: league.sql
SELECT team_id, league_id, abbreviation, nickname, city, year_founded, arena, arena_capacity, is_active
FROM loaded_teams
