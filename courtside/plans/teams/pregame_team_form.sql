-- Each side's means over its last five games on earlier days.
WITH
-- include: league.sql
, team_games AS (
    SELECT s.*, coalesce(sum(l.reb), 0) AS reb, coalesce(sum(l.ftm), 0) AS ftm, coalesce(sum(l.blk), 0) AS blk
    FROM decided_sides s LEFT JOIN loaded_lines l USING (game_id, team_id)
    WHERE s.game_date_est IS NOT NULL GROUP BY ALL
),
recent AS (
    SELECT s.game_id, s.venue, s.team_id, e.scored, e.conceded, e.reb, e.ftm, e.blk
    FROM team_games s
    LEFT JOIN team_games e ON e.season = s.season AND e.team_id = s.team_id AND e.game_date_est < s.game_date_est
    QUALIFY row_number() OVER (PARTITION BY s.game_id, s.venue ORDER BY e.game_date_est DESC, e.game_id DESC) <= 5
)
SELECT game_id, venue, team_id, count(scored)::INTEGER AS recent_count, avg(scored) AS mean_scored,
       avg(conceded) AS mean_conceded, avg(reb) AS mean_reb, avg(ftm) AS mean_ftm, avg(blk) AS mean_blk
FROM recent GROUP BY ALL
