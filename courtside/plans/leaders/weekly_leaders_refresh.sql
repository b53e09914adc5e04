-- The leaders before and after the corrections.
WITH
-- include: league.sql
,
-- include: plans/leaders/weekly.sql
, old_leaders AS (SELECT season, season_week, player_id, productivity AS was FROM weekly_totals WHERE week_rank = 1),
new_leaders AS (
    SELECT season, season_week, player_id, sum(productivity) AS became
    FROM (SELECT * FROM valid_lines QUALIFY row_no = max(row_no) OVER (PARTITION BY game_id, player_id))
    GROUP BY season, season_week, player_id
    QUALIFY became = max(became) OVER (PARTITION BY season, season_week)
)
SELECT season, season_week, player_id, max(was) AS old_productivity, max(became) AS new_productivity,
       CASE WHEN count(was) = 0 THEN 'added' WHEN count(became) = 0 THEN 'removed'
            WHEN max(was) = max(became) THEN 'kept' ELSE 'updated' END AS change_kind
FROM (FROM old_leaders UNION ALL BY NAME FROM new_leaders)
GROUP BY season, season_week, player_id
