-- Each league's final table, from its decided games.
WITH
-- include: league.sql
, records AS (
    SELECT season, league_id, team_id,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, avg(won::INTEGER) AS win_pct,
           concat(count(*) FILTER (at_home AND won), '-', count(*) FILTER (at_home AND NOT won)) AS home_record,
           concat(count(*) FILTER (NOT at_home AND won), '-', count(*) FILTER (NOT at_home AND NOT won)) AS road_record
    FROM (SELECT *, scored > conceded AS won, venue = 'home' AS at_home FROM decided_sides)
    JOIN loaded_teams USING (team_id)
    WHERE league_id <> 0
    GROUP BY season, league_id, team_id
)
SELECT season, league_id, team_id, rank() OVER (league ORDER BY win_pct DESC) AS league_rank, wins, losses, win_pct,
       (max(wins - losses) OVER league - (wins - losses)) / 2 AS games_behind, home_record, road_record
FROM records
WINDOW league AS (PARTITION BY season, league_id)
