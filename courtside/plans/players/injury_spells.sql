-- Each player's unbroken runs of injured lines.
WITH
-- include: league.sql
, numbered AS (
    SELECT *, row_number() OVER games AS place, lead(game_date_est) OVER games AS next_date
    FROM loaded_lines WHERE player_id <> 0 AND game_date_est IS NOT NULL
    WINDOW games AS (PARTITION BY season, player_id ORDER BY game_date_est, game_id)
),
injured AS (
    SELECT *, place - row_number() OVER (PARTITION BY season, player_id ORDER BY place) AS fit_games
    FROM numbered WHERE regexp_matches(remark, '[iI][nN][jJ][uU][rR]')
)
SELECT season, player_id, row_number() OVER (PARTITION BY season, player_id ORDER BY fit_games) AS spell_no,
       min(game_date_est) AS first_date, max(game_date_est) AS last_date, count(*) AS games_missed,
       last(next_date ORDER BY place) AS return_date
FROM injured GROUP BY season, player_id, fit_games
