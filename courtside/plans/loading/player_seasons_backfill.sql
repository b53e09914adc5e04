-- Memberships from rosters and box scores.
WITH
-- include: league.sql
, seen AS (SELECT player_id, team_id, season, count(*) AS line_count FROM loaded_lines GROUP BY ALL)
SELECT player_id, team_id, season, if(m.player_id IS NULL, 'box_score', 'roster') AS origin,
       coalesce(seen.line_count, 0) AS line_count
FROM loaded_memberships m FULL JOIN seen USING (player_id, team_id, season)
