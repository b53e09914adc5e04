-- Each side's last published record before the game's day.
WITH
-- include: league.sql
,
-- include: plans/loading/standings.sql
SELECT game_id, venue, s.team_id, max(e.standingsdate) AS standingsdate,
       arg_max(e.wins, e.standingsdate) AS wins, arg_max(e.losses, e.standingsdate) AS losses
FROM game_sides s
LEFT JOIN standings e ON e.season_id = s.season AND e.team_id = s.team_id AND e.standingsdate < s.game_date_est
GROUP BY game_id, venue, s.team_id
