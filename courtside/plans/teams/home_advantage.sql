-- How often and by how much the hosts of each league win against its other members.
WITH
-- include: league.sql
SELECT season, league_id, count(*) AS game_count, avg((pts_home > pts_away)::INTEGER) AS home_win_rate,
       avg(pts_home - pts_away) AS mean_margin, sqrt(var_samp(pts_home - pts_away) / count(*)) AS margin_error
FROM decided_games JOIN loaded_teams ON team_id = team_id_home
WHERE league_id <> 0 AND (team_id_away, league_id) IN (SELECT (team_id, league_id) FROM loaded_teams)
GROUP BY season, league_id
