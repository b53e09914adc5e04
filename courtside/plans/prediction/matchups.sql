-- The answer to each row of a table expression named requests.
rated AS (SELECT * FROM code_means JOIN season_means USING (season)),
estimated AS (
    SELECT r.*, (h.offense * a.defense) ^ 14 AS x, (h.defense * a.offense) ^ 14 AS y,
           CASE WHEN h.season IS NULL OR a.season IS NULL THEN 'no_games'
                WHEN 0 IN (x + y, h.home_mean, h.away_mean, a.home_mean, a.away_mean) THEN 'undefined'
                ELSE 'ok' END AS status,
           (h.home_mean + a.home_mean) / 2 * (h.offense / h.home_mean) * (a.defense / a.home_mean) AS for_host,
           (h.away_mean + a.away_mean) / 2 * (a.offense / a.away_mean) * (h.defense / h.away_mean) AS for_visitor
    FROM requests r
    LEFT JOIN rated h ON h.venue = 'home' AND h.season = home_season AND h.code = lower(strip_accents(home_team))
    LEFT JOIN rated a ON a.venue = 'away' AND a.season = away_season AND a.code = lower(strip_accents(away_team))
),
answers AS (
    SELECT *, if(status = 'ok', x / (x + y), NULL) AS home_win_prob,
           if(status = 'ok', for_host, NULL) AS home_points, if(status = 'ok', for_visitor, NULL) AS away_points
    FROM estimated
)
