-- The missing and unknown ids in each column that points to another source.
WITH links (source_column, parent) AS (
    VALUES ('players.team_id', 'teams'), ('games.team_id_home', 'teams'), ('games.team_id_away', 'teams'),
           ('games_details.game_id', 'games'), ('games_details.team_id', 'teams'),
           ('games_details.player_id', 'players'), ('ranking.team_id', 'teams')
),
children (source_column, row_no, id) AS (
    SELECT 'players.team_id', row_no, team_id FROM players
    UNION ALL SELECT 'games.team_id_home', row_no, team_id_home FROM games
    UNION ALL SELECT 'games.team_id_away', row_no, team_id_away FROM games
    UNION ALL SELECT 'games_details.game_id', row_no, game_id FROM games_details
    UNION ALL SELECT 'games_details.team_id', row_no, team_id FROM games_details
    UNION ALL SELECT 'games_details.player_id', row_no, player_id FROM games_details
    UNION ALL SELECT 'ranking.team_id', row_no, team_id FROM ranking
),
known (source, known_id) AS (
    SELECT 'teams', team_id FROM teams
    UNION SELECT 'games', game_id FROM games
    UNION SELECT 'players', player_id FROM players
)
SELECT source_column, count(row_no) AS row_count, count(row_no) - count(id) AS missing_count,
       count(id) FILTER (known_id IS NULL) AS orphan_count,
       count(DISTINCT id) FILTER (known_id IS NULL) AS unknown_values
FROM links LEFT JOIN children USING (source_column) LEFT JOIN known ON source = parent AND known_id = id
GROUP BY source_column
