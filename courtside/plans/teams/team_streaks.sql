-- Each team's unbroken runs of wins or of losses.
WITH
-- include: league.sql
, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY game_date_est, game_id) AS place,
           row_number() OVER (PARTITION BY season, team_id, won ORDER BY game_date_est, game_id) AS place_in_kind
    FROM (SELECT *, scored > conceded AS won FROM decided_sides WHERE game_date_est IS NOT NULL)
)
SELECT season, team_id, row_number() OVER (PARTITION BY season, team_id ORDER BY min(place)) AS streak_no, won,
       min(game_date_est) AS first_date, max(game_date_est) AS last_date, count(*) AS game_count
FROM numbered GROUP BY season, team_id, won, place - place_in_kind
