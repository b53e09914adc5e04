-- Each league's top three of every week.
WITH
-- include: league.sql
SELECT league_id, season, season_week, player_id, p.player_name, sum(l.productivity) AS productivity,
       rank() OVER (PARTITION BY league_id, season, season_week ORDER BY sum(l.productivity) DESC) AS week_rank
FROM loaded_lines l JOIN loaded_teams USING (team_id) JOIN loaded_players p USING (player_id)
GROUP BY league_id, season, season_week, player_id, p.player_name
QUALIFY week_rank <= 3
