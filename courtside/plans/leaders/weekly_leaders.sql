-- The most productive players of each week.
WITH
-- include: league.sql
,
-- include: plans/leaders/weekly.sql
SELECT season, season_week, player_id, player_name, productivity
FROM weekly_totals JOIN loaded_players USING (player_id) WHERE week_rank = 1
