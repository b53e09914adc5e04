-- The roster rows of the player who has the most.
WITH
-- include: league.sql
SELECT row_no, player_id, player_name, team_id, season FROM roster_rows
WHERE player_id = (SELECT player_id FROM roster_rows WHERE player_id <> 0
                   GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1)
