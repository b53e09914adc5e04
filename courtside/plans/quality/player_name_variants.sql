-- The players with several spellings.
WITH
-- include: league.sql
, spellings AS (
    SELECT player_id, player_name AS spelling, count(*) AS uses
    FROM (SELECT player_id, player_name FROM roster_rows UNION ALL SELECT player_id, player_name FROM line_rows)
    WHERE player_name <> '' GROUP BY ALL
)
SELECT player_id, player_name, count(*) AS spelling_count,
       first(spelling ORDER BY uses DESC, spelling) AS common_name, max(uses) AS common_count
FROM spellings JOIN loaded_players USING (player_id)
GROUP BY ALL HAVING count(*) > 1
