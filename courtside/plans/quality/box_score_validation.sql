-- One row per raw line and broken rule.
WITH lines AS (
    SELECT row_no, game_id, team_id, player_id, play_time,
           if(isnan(COLUMNS('^(fg.*|ft.|reb|ast|pts)$')), NULL, COLUMNS('^(fg.*|ft.|reb|ast|pts)$'))
    FROM games_details
)
SELECT row_no, rule_name, game_id, player_id
FROM (SELECT row_no, game_id, player_id,
             game_id IS NULL OR team_id IS NULL OR player_id IS NULL AS missing_id,
             play_time <> '' AND (pts IS NULL OR reb IS NULL OR ast IS NULL) AS missing_stat,
             fgm > fga OR fg3m > fg3a OR ftm > fta AS made_over_attempted,
             pts <> 2 * fgm + fg3m + ftm AS points_mismatch,
             NOT regexp_full_match(play_time, '|\d{1,3}(:[0-5]\d)?') AS bad_play_time
      FROM lines)
UNPIVOT (broken FOR rule_name IN (missing_id, missing_stat, made_over_attempted, points_mismatch, bad_play_time))
WHERE broken
