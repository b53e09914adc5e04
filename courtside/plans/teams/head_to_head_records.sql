-- All meetings of every two teams.
WITH
-- include: league.sql
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS game_count,
       count(*) FILTER (scored > conceded) AS wins_a, count(*) FILTER (scored < conceded) AS wins_b,
       sum(scored) AS points_a, sum(conceded) AS points_b, max(game_date_est) AS last_date,
       last(if(scored > conceded, team_id, opponent_id) ORDER BY game_date_est, game_id)
           FILTER (game_date_est IS NOT NULL) AS last_winner
FROM decided_sides WHERE team_id < opponent_id GROUP BY team_id, opponent_id
