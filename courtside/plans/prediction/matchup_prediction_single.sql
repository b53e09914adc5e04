-- The prediction of one game.
WITH
-- include: league.sql
,
-- include: plans/teams/ratings.sql
,
requests(home_season, home_team, away_season, away_team) AS (VALUES (2017::BIGINT, 'WQJL', 2019::BIGINT, 'GKZR'))
,
-- include: plans/prediction/matchups.sql
SELECT home_season, home_team, away_season, away_team, home_win_prob, home_points, away_points, status FROM answers
