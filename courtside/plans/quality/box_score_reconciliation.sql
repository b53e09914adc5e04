-- Each side's score against the points of its lines.
WITH
-- include: league.sql
SELECT s.game_id, venue, s.team_id, scored AS game_pts, count(l.pts) AS line_count,
       coalesce(sum(l.pts), 0) AS line_pts,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN line_pts = scored THEN 'match' ELSE 'mismatch' END AS status
FROM game_sides s LEFT JOIN loaded_lines l USING (game_id, team_id)
GROUP BY s.game_id, venue, s.team_id, scored
