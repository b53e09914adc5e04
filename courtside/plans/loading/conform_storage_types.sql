-- Every raw line in narrow column types.
WITH
-- include: league.sql
SELECT row_no, least(greatest(COLUMNS('_id$'), -2147483648), 2147483647)::INTEGER,
       left(player_name, 100) AS player_name, left(remark, 100) AS remark,
       fg_pct::FLOAT AS fg_pct, pts::FLOAT AS pts, reb::FLOAT AS reb, ast::FLOAT AS ast,
       list_bool_or([try_cast(id AS INTEGER) IS NULL FOR id IN [l.game_id, l.team_id, l.player_id]]) AS id_clamped,
       length(l.player_name) > 100 OR length(l.remark) > 100 AS text_cut
FROM line_rows l
