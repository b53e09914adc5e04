-- How many new keys the drops add to each loaded table.
WITH
-- include: league.sql
,
-- include: sources/drops.sql
, delivered AS (
    SELECT file_name,
           coalesce(integers[list_position(names, 'team_id')], 0) AS team_id,
           coalesce(integers[list_position(names, 'player_id')], 0) AS player_id,
           coalesce(integers[list_position(names, 'game_id')], 0) AS game_id,
           coalesce(integers[list_position(names, 'season')], 0) AS season,
           coalesce(integers[list_position(names, 'team_id_home')], 0) AS team_id_home,
           coalesce(integers[list_position(names, 'team_id_away')], 0) AS team_id_away
    FROM readable_lines
),
all_teams AS (
    SELECT team_id FROM loaded_teams UNION SELECT team_id FROM delivered WHERE file_name = 'teams.csv'
),
all_players AS (
    SELECT player_id FROM loaded_players
    UNION SELECT player_id FROM delivered WHERE file_name IN ('players.csv', 'games_details.csv')
),
all_memberships AS (
    SELECT * FROM loaded_memberships
    UNION SELECT player_id, team_id, season FROM delivered
    WHERE file_name = 'players.csv' AND team_id IN (FROM all_teams)
),
all_games AS (
    SELECT game_id FROM loaded_games
    UNION SELECT game_id FROM delivered
    WHERE file_name = 'games.csv' AND team_id_home IN (FROM all_teams) AND team_id_away IN (FROM all_teams)
),
all_lines AS (
    SELECT game_id, player_id FROM loaded_lines
    UNION SELECT game_id, player_id FROM delivered
    WHERE file_name = 'games_details.csv' AND game_id IN (FROM all_games) AND team_id IN (FROM all_teams)
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_inserted, rows_after
FROM (VALUES
    ('teams', (SELECT count(*) FROM loaded_teams), (SELECT count(*) FROM all_teams)),
    ('players', (SELECT count(*) FROM loaded_players), (SELECT count(*) FROM all_players)),
    ('player_seasons', (SELECT count(*) FROM loaded_memberships), (SELECT count(*) FROM all_memberships)),
    ('games', (SELECT count(*) FROM loaded_games), (SELECT count(*) FROM all_games)),
    ('games_details', (SELECT count(*) FROM loaded_lines), (SELECT count(*) FROM all_lines))
) sizes(table_name, rows_before, rows_after)
