-- The readable lines of all game files, typed and filled.
WITH
-- include: sources/drops.sql
, game_lines AS (
    SELECT *, texts[list_position(names, 'game_date_est')] AS date_text,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND NOT starts_with(date_text, '0000')
                THEN try_cast(date_text[:10] AS DATE) END AS game_day
    FROM readable_lines WHERE file_name = 'games.csv'
)
SELECT row_no, drop_id,
       coalesce(integers[list_position(names, 'game_id')], 0) AS game_id,
       coalesce(game_day, DATE '2022-01-01') AS game_date_est,
       game_day IS NULL AS date_filled,
       coalesce(integers[list_position(names, 'season')], 0) AS season,
       coalesce(texts[list_position(names, 'game_status_text')], '') AS game_status_text,
       coalesce(integers[list_position(names, 'team_id_home')], 0) AS team_id_home,
       coalesce(integers[list_position(names, 'team_id_away')], 0) AS team_id_away,
       coalesce(numbers[list_position(names, 'pts_home')], 0) AS pts_home,
       coalesce(numbers[list_position(names, 'pts_away')], 0) AS pts_away,
       coalesce(integers[list_position(names, 'attendance')], 0) AS attendance
FROM game_lines
