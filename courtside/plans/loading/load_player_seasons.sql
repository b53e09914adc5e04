-- The roster's memberships of known teams.
WITH
-- include: league.sql
SELECT player_id, team_id, season FROM loaded_memberships
