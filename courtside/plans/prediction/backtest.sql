-- Every dated decided game with the estimates from its season's earlier days.
histories AS (
    SELECT game_id, season, pts_home > pts_away AS home_won,
           avg(pts_home) OVER host * avg(pts_home) OVER visitor AS x,
           avg(pts_away) OVER host * avg(pts_away) OVER visitor AS y,
           avg(pts_home) OVER everyone AS home_mean, avg(pts_away) OVER everyone AS away_mean
    FROM decided_games WHERE game_date_est IS NOT NULL
    WINDOW
        host AS (PARTITION BY season, team_id_home ORDER BY game_date_est RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        visitor AS (PARTITION BY season, team_id_away ORDER BY game_date_est RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        everyone AS (PARTITION BY season ORDER BY game_date_est RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
),
replayed AS (
    SELECT game_id, season, home_won, x ^ 14 / (x ^ 14 + y ^ 14) AS home_win_prob,
           x / home_mean AS home_points, y / away_mean AS away_points
    FROM histories
)
