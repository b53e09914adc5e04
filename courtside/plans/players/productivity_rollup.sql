-- Productivity by season, league and position, with subtotals.
WITH
-- include: league.sql
SELECT season, league_id, start_position, count(*) AS line_count, count(DISTINCT player_id) AS player_count,
       sum(l.productivity) AS productivity, avg(l.productivity) AS mean_productivity
FROM loaded_lines l JOIN loaded_teams USING (team_id)
GROUP BY CUBE (season, league_id, start_position) HAVING count(*) > 0
