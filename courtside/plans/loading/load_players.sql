-- Each player's first name on a roster, or else in a box score.
WITH
-- include: league.sql
SELECT player_id, player_name, origin FROM loaded_players
