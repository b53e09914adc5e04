-- The standings entries that disagree with the results so far.
WITH
-- include: league.sql
,
-- include: plans/loading/standings.sql
SELECT season_id, e.team_id, standingsdate,
       wins - count(*) FILTER (scored > conceded) AS win_gap,
       losses - count(*) FILTER (scored < conceded) AS loss_gap
FROM standings e
LEFT JOIN decided_sides s ON s.season = season_id AND s.team_id = e.team_id AND game_date_est <= standingsdate
GROUP BY season_id, e.team_id, standingsdate, wins, losses
HAVING win_gap <> 0 OR loss_gap <> 0
