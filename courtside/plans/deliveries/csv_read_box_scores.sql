-- The readable lines of all box-score files, typed.
WITH
-- include: sources/drops.sql
SELECT row_no, drop_id,
       integers[list_position(names, 'game_id')] AS game_id,
       integers[list_position(names, 'team_id')] AS team_id,
       integers[list_position(names, 'player_id')] AS player_id,
       texts[list_position(names, 'player_name')] AS player_name,
       texts[list_position(names, 'remark')] AS remark,
       texts[list_position(names, 'play_time')] AS play_time,
       numbers[list_position(names, 'pts')] AS pts,
       numbers[list_position(names, 'reb')] AS reb,
       numbers[list_position(names, 'ast')] AS ast,
       numbers[list_position(names, 'fg_pct')] AS fg_pct,
       (list_count([texts[list_position(names, name)]
                    FOR name IN ['game_id', 'team_id', 'player_id', 'pts', 'reb', 'ast', 'fg_pct']])
        - list_count([game_id, team_id, player_id, pts, reb, ast, fg_pct]))::INTEGER AS bad_values
FROM readable_lines WHERE file_name = 'games_details.csv'
