-- The loaded league, as table expressions over the raw sources.
team_rows AS (
    SELECT row_no, coalesce(COLUMNS('^(team_id|league_id|year_founded)$'), 0),
           coalesce(COLUMNS('^(abbreviation|nickname|city|arena)$'), ''),
           if(NOT isnan(arena_capacity), arena_capacity, 0) AS arena_capacity,
           coalesce(is_active, false) AS is_active
    FROM teams
),
roster_rows AS (
    SELECT row_no, coalesce(COLUMNS('^(player_id|team_id|season)$'), 0), coalesce(player_name, '') AS player_name
    FROM players
),
game_rows AS (
    SELECT row_no, game_date_est, coalesce(game_status_text, '') AS game_status_text,
           coalesce(COLUMNS('_id|^season$|^attendance$'), 0),
           if(NOT isnan(pts_home), pts_home, 0) AS pts_home,
           if(NOT isnan(pts_away), pts_away, 0) AS pts_away
    FROM games
),
line_rows AS (
    SELECT row_no, coalesce(COLUMNS('_id$'), 0),
           coalesce(COLUMNS('^(team_abbreviation|team_city|player_name|start_position|remark|play_time)$'), ''),
           if(NOT isnan(COLUMNS('^(fg.*|ft.|reb|ast|stl|blk|tov|pts)$')),
              COLUMNS('^(fg.*|ft.|reb|ast|stl|blk|tov|pts)$'), 0)
    FROM games_details
),
loaded_teams AS (
    SELECT * FROM team_rows QUALIFY row_no = min(row_no) OVER (PARTITION BY team_id)
),
loaded_players AS (
    SELECT player_id, player_name, origin
    FROM (SELECT player_id, player_name, row_no, 'roster' AS origin FROM roster_rows
          UNION ALL
          SELECT player_id, player_name, row_no, 'box_score' FROM line_rows)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY origin <> 'roster', row_no) = 1
),
loaded_memberships AS (
    SELECT DISTINCT player_id, team_id, season FROM roster_rows WHERE team_id IN (SELECT team_id FROM team_rows)
),
loaded_games AS (
    SELECT *,
           game_date_est - dayofweek(game_date_est)::INTEGER AS week_start,
           strftime(week_start, '%Y%U')::INTEGER AS season_week
    FROM game_rows
    WHERE team_id_home IN (SELECT team_id FROM team_rows) AND team_id_away IN (SELECT team_id FROM team_rows)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY game_id)
),
valid_lines AS (
    SELECT l.*, pts + reb + ast AS productivity, season, game_date_est, week_start, season_week
    FROM line_rows l JOIN loaded_games USING (game_id)
    WHERE team_id IN (SELECT team_id FROM team_rows)
),
loaded_lines AS (
    SELECT * FROM valid_lines QUALIFY row_no = min(row_no) OVER (PARTITION BY game_id, player_id)
),
decided_games AS (
    SELECT * FROM loaded_games
    WHERE team_id_home <> team_id_away AND least(pts_home, pts_away) > 0 AND pts_home <> pts_away
),
game_sides AS (
    SELECT game_id, season, game_date_est, 'home' AS venue, team_id_home AS team_id,
           team_id_away AS opponent_id, pts_home AS scored, pts_away AS conceded
    FROM loaded_games
    UNION ALL
    SELECT game_id, season, game_date_est, 'away', team_id_away, team_id_home, pts_away, pts_home
    FROM loaded_games
),
decided_sides AS (
    SELECT * FROM game_sides WHERE game_id IN (SELECT game_id FROM decided_games)
)
