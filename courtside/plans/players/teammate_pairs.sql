-- How often and how well two teammates played together.
WITH
-- include: league.sql
, appearances AS (SELECT * FROM loaded_lines WHERE play_time <> '' AND player_id <> 0)
SELECT g.season, a.player_id AS player_a, b.player_id AS player_b, count(*) AS games_together,
       count(*) FILTER (a.team_id = if(pts_home > pts_away, team_id_home, team_id_away)) AS wins,
       sum(a.productivity + b.productivity) AS joint_productivity
FROM decided_games g
JOIN appearances a ON a.game_id = g.game_id
JOIN appearances b ON b.game_id = a.game_id AND b.team_id = a.team_id AND a.player_id < b.player_id
GROUP BY ALL
