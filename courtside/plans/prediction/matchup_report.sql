-- The two sentences of each answerable request.
WITH
-- include: league.sql
,
-- include: plans/teams/ratings.sql
,
requests AS (SELECT DISTINCT * FROM matchups)
,
-- include: plans/prediction/matchups.sql
SELECT request_id,
       printf('%s has %.1f%% of win', home_team, 100 * home_win_prob + 1e-10) AS win_text,
       printf('Expected score: %s %.1f - %s %.1f', home_team, home_points + 1e-10, away_team, away_points + 1e-10)
           AS score_text
FROM answers WHERE status = 'ok'
