-- A prediction for every pairing within a league and season.
WITH
-- include: league.sql
,
-- include: plans/teams/ratings.sql
, members AS (SELECT team_means.*, league_id FROM team_means JOIN loaded_teams USING (team_id) WHERE league_id <> 0),
pairings AS (
    SELECT season, h.team_id AS team_id_home, a.team_id AS team_id_away, league_id, home_mean, away_mean,
           h.offense * a.defense AS x, h.defense * a.offense AS y,
           0 NOT IN (x ^ 14 + y ^ 14, home_mean, away_mean) AS defined
    FROM members h JOIN members a USING (season, league_id) JOIN season_means USING (season)
    WHERE h.venue = 'home' AND a.venue = 'away'
)
SELECT season, team_id_home, team_id_away, league_id, if(defined, x ^ 14 / (x ^ 14 + y ^ 14), NULL) AS home_win_prob,
       if(defined, x / home_mean, NULL) AS home_points, if(defined, y / away_mean, NULL) AS away_points
FROM pairings
