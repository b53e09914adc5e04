-- Recent form and rest at every appearance.
WITH
-- include: league.sql
SELECT player_id, game_id, game_date_est, productivity,
       avg(productivity) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS last5_mean,
       (game_date_est - lag(game_date_est) OVER career)::INTEGER AS rest_days,
       sum(productivity) OVER (PARTITION BY player_id ORDER BY game_date_est
                               RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS days28_total
FROM loaded_lines WHERE play_time <> '' AND game_date_est IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY game_date_est, game_id)
