-- The frequency and place of each value of four key columns.
SELECT source_column, column_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY source_column ORDER BY count(*) DESC, column_value) AS place
FROM (SELECT 'teams.team_id' AS source_column, team_id AS column_value FROM teams
      UNION ALL SELECT 'ranking.season_id', season_id FROM ranking
      UNION ALL SELECT 'games_details.team_id', team_id FROM games_details
      UNION ALL SELECT 'games_details.player_id', player_id FROM games_details)
WHERE column_value IS NOT NULL
GROUP BY source_column, column_value
