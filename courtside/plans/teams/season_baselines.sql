-- Each season's mean points, over all games and over decided ones.
WITH
-- include: league.sql
SELECT g.season, count(*) AS game_count, avg(g.pts_home) AS home_mean, avg(g.pts_away) AS away_mean,
       count(d.game_id) AS decided_count, avg(d.pts_home) AS decided_home_mean, avg(d.pts_away) AS decided_away_mean
FROM loaded_games g LEFT JOIN decided_games d USING (game_id) GROUP BY g.season
