-- The winning shares of each team, its opponents and theirs.
WITH
-- include: league.sql
, elsewhere AS (
    SELECT game_id, team_id AS opponent_id,
           (sum(won) OVER whole - sum(won) OVER pairing) / nullif(count(*) OVER whole - count(*) OVER pairing, 0)
               AS share_won
    FROM (SELECT *, (scored > conceded)::INTEGER AS won FROM decided_sides) s
    WINDOW whole AS (PARTITION BY season, team_id), pairing AS (PARTITION BY season, team_id, s.opponent_id)
),
first_order AS (
    SELECT season, team_id, count(*) AS game_count, avg((scored > conceded)::INTEGER) AS win_pct,
           avg(share_won) AS opp_win_pct
    FROM decided_sides JOIN elsewhere USING (game_id, opponent_id) GROUP BY season, team_id
)
SELECT own.*, avg(other.opp_win_pct) AS opp_opp_win_pct
FROM first_order own
JOIN decided_sides s USING (season, team_id)
JOIN first_order other ON other.season = s.season AND other.team_id = s.opponent_id
GROUP BY ALL
