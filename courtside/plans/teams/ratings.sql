-- Scoring means of seasons, of teams, and of pools of teams with matching codes.
season_means AS (
    SELECT season, avg(pts_home) AS home_mean, avg(pts_away) AS away_mean FROM loaded_games GROUP BY season
),
team_means AS (
    SELECT season, team_id, venue, count(*) AS game_count, avg(scored) AS offense, avg(conceded) AS defense
    FROM game_sides GROUP BY ALL
),
team_codes AS (SELECT team_id, abbreviation, lower(strip_accents(abbreviation)) AS code FROM loaded_teams),
code_means AS (
    SELECT season, code, venue, count(*) AS game_count, avg(scored) AS offense, avg(conceded) AS defense
    FROM game_sides JOIN team_codes USING (team_id) GROUP BY ALL
)
