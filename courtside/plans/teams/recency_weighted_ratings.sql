-- Means in which a game's weight halves every 30 days.
WITH
-- include: league.sql
, weighted AS (
    SELECT *, 0.5 ^ ((max(game_date_est) OVER (PARTITION BY season, team_id, venue) - game_date_est) / 30) AS weight
    FROM decided_sides WHERE game_date_est IS NOT NULL
)
SELECT season, team_id, venue, count(*) AS game_count, max(game_date_est) AS last_date,
       sum(weight * scored) / sum(weight) AS offense, sum(weight * conceded) / sum(weight) AS defense,
       offense ^ 14 / (offense ^ 14 + defense ^ 14) AS expected_win_pct
FROM weighted GROUP BY season, team_id, venue
