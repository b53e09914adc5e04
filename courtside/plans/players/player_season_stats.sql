-- Each player's season line.
WITH
-- include: league.sql
, timed AS (
    SELECT *, if(regexp_full_match(play_time, '\d{1,3}(:[0-5]\d)?'),
                 60 * try_cast(split_part(play_time, ':', 1) AS BIGINT)
                     + coalesce(try_cast(split_part(play_time, ':', 2) AS BIGINT), 0), 0) AS time_played
    FROM loaded_lines
)
SELECT season, player_id, count(*) FILTER (play_time <> '') AS appearances, count(DISTINCT team_id) AS team_count,
       sum(time_played)::BIGINT AS seconds_played, sum(pts) AS pts, sum(reb) AS reb, sum(ast) AS ast,
       sum(fgm) / nullif(sum(fga), 0) AS fg_pct,
       sum(productivity) / nullif(appearances, 0) AS productivity_per_game,
       rank() OVER (PARTITION BY season ORDER BY sum(productivity) DESC) AS season_rank
FROM timed GROUP BY season, player_id
