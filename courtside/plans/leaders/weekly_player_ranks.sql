-- Every player's weekly total and rank.
WITH
-- include: league.sql
,
-- include: plans/leaders/weekly.sql
SELECT * FROM weekly_totals
