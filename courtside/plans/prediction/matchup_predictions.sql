-- One prediction per request.
WITH
-- include: league.sql
,
-- include: plans/teams/ratings.sql
,
requests AS (SELECT DISTINCT * FROM matchups)
,
-- include: plans/prediction/matchups.sql
SELECT request_id, home_win_prob, home_points, away_points, status FROM answers
