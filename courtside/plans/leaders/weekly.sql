-- Each player's total and rank per week.
weekly_totals AS (
    SELECT season, season_week, player_id, week_start, count(*) AS line_count, sum(l.productivity) AS productivity,
           rank() OVER (PARTITION BY season, season_week ORDER BY sum(l.productivity) DESC) AS week_rank
    FROM loaded_lines l GROUP BY season, season_week, player_id, week_start
)
