-- Each team's final wins, as projected on the day by which half of the season's dated games are due.
WITH
-- include: league.sql
, halved AS (
    SELECT *, quantile_disc(game_date_est, 0.5) OVER (PARTITION BY season) AS cut_off,
           game_id IN (SELECT game_id FROM decided_games) AS is_decided
    FROM loaded_games WHERE team_id_home <> team_id_away
),
rated AS (
    SELECT game_id, cut_off, is_decided, is_over,
           coalesce(avg(pts_home) FILTER (is_over) OVER host, 1)
               * coalesce(avg(pts_home) FILTER (is_over) OVER visitor, 1) AS x,
           coalesce(avg(pts_away) FILTER (is_over) OVER host, 1)
               * coalesce(avg(pts_away) FILTER (is_over) OVER visitor, 1) AS y
    FROM (SELECT *, coalesce(is_decided AND game_date_est <= cut_off, false) AS is_over FROM halved)
    WINDOW host AS (PARTITION BY season, team_id_home), visitor AS (PARTITION BY season, team_id_away)
),
chances AS (
    SELECT season, team_id, cut_off, is_over, is_decided AND scored > conceded AS won,
           if(venue = 'home', x, y) ^ 14 / (x ^ 14 + y ^ 14) AS chance, x ^ 14 / (x ^ 14 + y ^ 14) AS home_chance
    FROM game_sides JOIN rated USING (game_id)
)
SELECT season, team_id, cut_off,
       count(*) FILTER (is_over AND won) AS wins_so_far, count(*) FILTER (NOT is_over) AS games_left,
       wins_so_far + coalesce(sum(chance) FILTER (NOT is_over), 0) AS projected_wins,
       sqrt(coalesce(sum(home_chance * (1 - home_chance)) FILTER (NOT is_over), 0)) AS wins_spread,
       count(*) FILTER (won) AS final_wins
FROM chances GROUP BY season, team_id, cut_off
