-- The standings of known teams, with their records as numbers.
WITH
-- include: league.sql
,
-- include: plans/loading/standings.sql
SELECT season_id, team_id, standingsdate, league_id, conference, games_played, wins, losses,
       try_cast(regexp_extract(home_record, '^(\d{1,9})-(\d{1,9})$', 1) AS BIGINT) AS home_wins,
       try_cast(regexp_extract(home_record, '^(\d{1,9})-(\d{1,9})$', 2) AS BIGINT) AS home_losses,
       try_cast(regexp_extract(road_record, '^(\d{1,9})-(\d{1,9})$', 1) AS BIGINT) AS road_wins,
       try_cast(regexp_extract(road_record, '^(\d{1,9})-(\d{1,9})$', 2) AS BIGINT) AS road_losses
FROM standings WHERE team_id IN (SELECT team_id FROM team_rows)
