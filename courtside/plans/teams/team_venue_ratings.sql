-- Scoring means per season, code and venue.
WITH
-- include: league.sql
,
-- include: plans/teams/ratings.sql
, pools AS (
    SELECT code, min(team_id) AS pool_team_id, arg_min(abbreviation, team_id) AS team_code FROM team_codes GROUP BY code
)
SELECT season, pool_team_id, venue, team_code, game_count, offense, defense FROM code_means JOIN pools USING (code)
