-- Each team's means relative to its season's.
WITH
-- include: league.sql
,
-- include: plans/teams/ratings.sql
SELECT season, team_id, venue,
       offense / nullif(if(venue = 'home', home_mean, away_mean), 0) AS offense_factor,
       defense / nullif(if(venue = 'home', away_mean, home_mean), 0) AS defense_factor,
       offense ^ 14 / nullif(offense ^ 14 + defense ^ 14, 0) AS expected_win_pct
FROM team_means JOIN season_means USING (season)
