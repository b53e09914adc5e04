-- How often each dropped column differs from what is kept.
WITH
-- include: league.sql
SELECT 'visitor_team_id' AS column_name, count(*) AS rows_compared,
       count(*) FILTER (visitor_team_id <> team_id_away) AS mismatch_count
FROM game_rows
UNION ALL
SELECT 'home_team_id', count(*), count(*) FILTER (home_team_id <> team_id_home) FROM game_rows
UNION ALL
SELECT 'team_abbreviation', count(*), count(*) FILTER (team_abbreviation <> abbreviation)
FROM line_rows JOIN loaded_teams USING (team_id)
UNION ALL
SELECT 'team_city', count(*), count(*) FILTER (team_city <> city) FROM line_rows JOIN loaded_teams USING (team_id)
UNION ALL
SELECT 'player_name', count(*), count(*) FILTER (l.player_name <> p.player_name)
FROM line_rows l JOIN loaded_players p USING (player_id)
