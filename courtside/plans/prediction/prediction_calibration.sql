-- Predicted against actual home wins, by probability band.
WITH
-- include: league.sql
,
-- include: plans/prediction/backtest.sql
SELECT season, least(floor(10 * p), 9)::INTEGER AS band, count(*) AS game_count, avg(p) AS mean_prob,
       avg(outcome) AS home_win_rate, avg((p - outcome) ^ 2) AS brier_score
FROM (SELECT season, round(home_win_prob, 9) AS p, home_won::INTEGER AS outcome FROM replayed)
WHERE p IS NOT NULL GROUP BY ALL
