-- The report lines of season 2020.
WITH
-- include: league.sql
,
-- include: plans/leaders/weekly.sql
, cells AS (
    SELECT season_week, player_id,
           [coalesce(season_week::VARCHAR, ''), player_name, printf('%.1f', productivity)] AS texts
    FROM weekly_totals JOIN loaded_players USING (player_id) WHERE week_rank = 1 AND season = 2020
)
SELECT season_week, player_id,
       array_to_string([text || repeat(' ', [10, 30, 5][place] - length(text)) FOR text, place IN texts], ' ')
           AS report_line
FROM cells
