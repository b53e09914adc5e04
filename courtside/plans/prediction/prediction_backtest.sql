-- The predictor replayed on every past game.
WITH
-- include: league.sql
,
-- include: plans/prediction/backtest.sql
SELECT * FROM replayed
