-- Each player's unbroken runs for one team.
WITH
-- include: league.sql
, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS place,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date_est, game_id) AS place_in_team
    FROM loaded_lines WHERE player_id <> 0 AND game_date_est IS NOT NULL
)
SELECT player_id, row_number() OVER stints AS stint_no, team_id,
       min(game_date_est) AS first_date, max(game_date_est) AS last_date, count(*) AS line_count,
       lead(min(game_date_est)) OVER stints AS next_start
FROM numbered GROUP BY player_id, team_id, place - place_in_team
WINDOW stints AS (PARTITION BY player_id ORDER BY min(place))
