-- Actual wins against those that the points predict.
WITH
-- include: league.sql
SELECT season, team_id, count(*) AS game_count, count(*) FILTER (scored > conceded) AS wins,
       sum(scored) AS points_for, sum(conceded) AS points_against,
       game_count * points_for ^ 14 / (points_for ^ 14 + points_against ^ 14) AS expected_wins,
       wins / expected_wins AS luck_ratio
FROM decided_sides GROUP BY season, team_id
