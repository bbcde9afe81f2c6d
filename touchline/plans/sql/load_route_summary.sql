-- Later-batch rows of both loads per target, route and error code.
WITH m AS (
WITH typed AS (
  SELECT source_file, line_no, split_part(source_file, '/', 1) AS folder,
    fixture_id AS raw_fixture_id, home_team_id AS raw_home_team_id, away_team_id AS raw_away_team_id,
    goals_home AS raw_goals_home, goals_away AS raw_goals_away, match_date AS raw_match_date,
    match_time AS raw_match_time, matchday_number AS raw_matchday_number, referee_id AS raw_referee_id,
    CASE WHEN trim(coalesce(fixture_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(fixture_id), '-?[0-9]+') THEN TRY_CAST(trim(fixture_id) AS BIGINT) END AS match_id,
    trim(coalesce(fixture_id, '')) <> '' AND match_id IS NULL AS bad_fixture_id,
    CASE WHEN trim(coalesce(match_date, '')) = '' THEN NULL
         WHEN regexp_full_match(trim(match_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(match_date) AS DATE) END AS d,
    trim(coalesce(match_date, '')) <> '' AND d IS NULL AS bad_match_date,
    CASE WHEN regexp_full_match(trim(match_time), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN trim(match_time) END AS t,
    trim(coalesce(match_time, '')) <> '' AND t IS NULL AS bad_match_time,
    CASE WHEN trim(coalesce(home_team_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(home_team_id), '-?[0-9]+') THEN TRY_CAST(trim(home_team_id) AS BIGINT) END AS home,
    trim(coalesce(home_team_id, '')) <> '' AND home IS NULL AS bad_home_team_id,
    CASE WHEN trim(coalesce(away_team_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(away_team_id), '-?[0-9]+') THEN TRY_CAST(trim(away_team_id) AS BIGINT) END AS away,
    trim(coalesce(away_team_id, '')) <> '' AND away IS NULL AS bad_away_team_id,
    CASE WHEN trim(coalesce(goals_home, '')) = '' THEN 0
         WHEN regexp_full_match(trim(goals_home), '-?[0-9]+') THEN TRY_CAST(trim(goals_home) AS INTEGER) END AS gh,
    trim(coalesce(goals_home, '')) <> '' AND gh IS NULL AS bad_goals_home,
    CASE WHEN trim(coalesce(goals_away, '')) = '' THEN 0
         WHEN regexp_full_match(trim(goals_away), '-?[0-9]+') THEN TRY_CAST(trim(goals_away) AS INTEGER) END AS ga,
    trim(coalesce(goals_away, '')) <> '' AND ga IS NULL AS bad_goals_away,
    CASE WHEN trim(coalesce(referee_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(referee_id), '-?[0-9]+') THEN TRY_CAST(trim(referee_id) AS BIGINT) END AS ref,
    trim(coalesce(referee_id, '')) <> '' AND ref IS NULL AS bad_referee_id,
    CASE WHEN trim(coalesce(matchday_number, '')) = '' THEN 0
         WHEN regexp_full_match(trim(matchday_number), '-?[0-9]+') THEN TRY_CAST(trim(matchday_number) AS INTEGER) END AS md,
    trim(coalesce(matchday_number, '')) <> '' AND md IS NULL AS bad_matchday_number,
    true AS _end
  FROM staged_matches
),
n_ref AS (SELECT count(*) AS n FROM referee_sheet),
checked AS (
  SELECT t.*,
    CASE
      WHEN bad_fixture_id OR bad_match_date OR bad_match_time OR bad_home_team_id OR bad_away_team_id
        OR bad_goals_home OR bad_goals_away OR bad_referee_id OR bad_matchday_number THEN 1
      WHEN gh NOT BETWEEN 0 AND 255 OR ga NOT BETWEEN 0 AND 255 OR md NOT BETWEEN 0 AND 255 THEN 2
      WHEN md NOT BETWEEN 0 AND 38 THEN 4
      WHEN ref NOT BETWEEN 0 AND (SELECT n FROM n_ref) - 1 THEN 5
    END AS code,
    CASE
      WHEN bad_fixture_id THEN 'fixture_id' WHEN bad_match_date THEN 'match_date' WHEN bad_match_time THEN 'match_time'
      WHEN bad_home_team_id THEN 'home_team_id' WHEN bad_away_team_id THEN 'away_team_id' WHEN bad_goals_home THEN 'goals_home'
      WHEN bad_goals_away THEN 'goals_away' WHEN bad_referee_id THEN 'referee_id' WHEN bad_matchday_number THEN 'matchday_number'
      WHEN gh NOT BETWEEN 0 AND 255 THEN 'goals_home' WHEN ga NOT BETWEEN 0 AND 255 THEN 'goals_away'
      WHEN md NOT BETWEEN 0 AND 255 THEN 'matchday_number'
      WHEN md NOT BETWEEN 0 AND 38 THEN 'matchday_number'
      WHEN ref NOT BETWEEN 0 AND (SELECT n FROM n_ref) - 1 THEN 'referee_id'
    END AS col
  FROM typed t
),
batch AS (
  SELECT c.*, match_id IN (SELECT match_id FROM typed WHERE folder = 'main' AND match_id IS NOT NULL) AS dup
  FROM checked c WHERE folder = 'additional'
),
ranked AS (
  SELECT b.*,
    CASE WHEN NOT coalesce(dup, false) AND code IS NULL
         THEN row_number() OVER (PARTITION BY match_id, (NOT coalesce(dup, false) AND code IS NULL) ORDER BY source_file, line_no) END AS rn
  FROM batch b
),
routed AS (
  SELECT *,
    CASE WHEN coalesce(dup, false) THEN 'duplicate' WHEN code IS NOT NULL OR rn > 1 THEN 'rejected' ELSE 'inserted' END AS route,
    CASE WHEN coalesce(dup, false) THEN NULL WHEN code IS NOT NULL THEN code WHEN rn > 1 THEN 6 END AS error_code,
    CASE WHEN coalesce(dup, false) THEN NULL WHEN code IS NOT NULL THEN col WHEN rn > 1 THEN 'fixture_id' END AS error_column
  FROM ranked
)
SELECT 'matches' AS target, route, error_code FROM routed
),
s AS (
WITH typed AS (
  SELECT source_file, line_no, split_part(source_file, '/', 1) AS folder, ball_possession AS raw_ball_possession,
    CASE WHEN trim(coalesce(fixture_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(fixture_id), '-?[0-9]+') THEN TRY_CAST(trim(fixture_id) AS BIGINT) END AS match_id,
    trim(coalesce(fixture_id, '')) <> '' AND match_id IS NULL AS bad_fixture_id,
    CASE WHEN trim(coalesce(team_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(team_id), '-?[0-9]+') THEN TRY_CAST(trim(team_id) AS BIGINT) END AS club_id,
    trim(coalesce(team_id, '')) <> '' AND club_id IS NULL AS bad_team_id,
    CASE WHEN trim(coalesce(shots_on_goal, '')) = '' THEN 0
         WHEN regexp_full_match(trim(shots_on_goal), '-?[0-9]+') THEN TRY_CAST(trim(shots_on_goal) AS INTEGER) END AS v_shots_on_goal,
    trim(coalesce(shots_on_goal, '')) <> '' AND v_shots_on_goal IS NULL AS bad_shots_on_goal,
    CASE WHEN trim(coalesce(total_shots, '')) = '' THEN 0
         WHEN regexp_full_match(trim(total_shots), '-?[0-9]+') THEN TRY_CAST(trim(total_shots) AS INTEGER) END AS v_total_shots,
    trim(coalesce(total_shots, '')) <> '' AND v_total_shots IS NULL AS bad_total_shots,
    CASE WHEN trim(coalesce(fouls, '')) = '' THEN 0
         WHEN regexp_full_match(trim(fouls), '-?[0-9]+') THEN TRY_CAST(trim(fouls) AS INTEGER) END AS v_fouls,
    trim(coalesce(fouls, '')) <> '' AND v_fouls IS NULL AS bad_fouls,
    CASE WHEN trim(coalesce(corner_kicks, '')) = '' THEN 0
         WHEN regexp_full_match(trim(corner_kicks), '-?[0-9]+') THEN TRY_CAST(trim(corner_kicks) AS INTEGER) END AS v_corner_kicks,
    trim(coalesce(corner_kicks, '')) <> '' AND v_corner_kicks IS NULL AS bad_corner_kicks,
    CASE WHEN trim(coalesce(offsides, '')) = '' THEN 0
         WHEN regexp_full_match(trim(offsides), '-?[0-9]+') THEN TRY_CAST(trim(offsides) AS INTEGER) END AS v_offsides,
    trim(coalesce(offsides, '')) <> '' AND v_offsides IS NULL AS bad_offsides,
    CASE WHEN trim(coalesce(yellow_cards, '')) = '' THEN 0
         WHEN regexp_full_match(trim(yellow_cards), '-?[0-9]+') THEN TRY_CAST(trim(yellow_cards) AS INTEGER) END AS v_yellow_cards,
    trim(coalesce(yellow_cards, '')) <> '' AND v_yellow_cards IS NULL AS bad_yellow_cards,
    CASE WHEN trim(coalesce(red_cards, '')) = '' THEN 0
         WHEN regexp_full_match(trim(red_cards), '-?[0-9]+') THEN TRY_CAST(trim(red_cards) AS INTEGER) END AS v_red_cards,
    trim(coalesce(red_cards, '')) <> '' AND v_red_cards IS NULL AS bad_red_cards,
    CASE WHEN trim(coalesce(ball_possession, '')) = '' THEN NULL
         WHEN regexp_full_match(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1), '-?[0-9]+')
         THEN TRY_CAST(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1) AS INTEGER) END AS possession,
    trim(coalesce(ball_possession, '')) <> '' AND possession IS NULL AS bad_ball_possession,
    CASE WHEN trim(coalesce(expected_goals, '')) = '' THEN NULL
         WHEN regexp_full_match(trim(expected_goals), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(expected_goals) AS DOUBLE) END AS xg,
    trim(coalesce(expected_goals, '')) <> '' AND xg IS NULL AS bad_expected_goals,
    CASE WHEN trim(is_home) = '1' THEN true WHEN trim(is_home) = '0' THEN false END AS home_flag,
    home_flag IS NULL AS bad_is_home,
    CASE WHEN trim(coalesce(matchday_number, '')) = '' THEN 0
         WHEN regexp_full_match(trim(matchday_number), '-?[0-9]+') THEN TRY_CAST(trim(matchday_number) AS INTEGER) END AS md,
    trim(coalesce(matchday_number, '')) <> '' AND md IS NULL AS bad_matchday_number,
    false AS bad_team_name
  FROM staged_team_stats
),
checked AS (
  SELECT t.*,
    CASE
      WHEN bad_fixture_id OR bad_team_id OR bad_team_name OR bad_shots_on_goal OR bad_total_shots OR bad_fouls OR bad_corner_kicks OR bad_offsides OR bad_ball_possession OR bad_yellow_cards OR bad_red_cards OR bad_expected_goals OR bad_is_home OR bad_matchday_number THEN 1
      WHEN v_shots_on_goal NOT BETWEEN 0 AND 255 OR v_total_shots NOT BETWEEN 0 AND 255 OR v_fouls NOT BETWEEN 0 AND 255 OR v_corner_kicks NOT BETWEEN 0 AND 255 OR v_offsides NOT BETWEEN 0 AND 255 OR v_yellow_cards NOT BETWEEN 0 AND 255 OR v_red_cards NOT BETWEEN 0 AND 255 THEN 2
      WHEN v_shots_on_goal < 0 OR v_total_shots < 0 OR v_fouls < 0 OR v_corner_kicks < 0 OR v_offsides < 0 OR v_yellow_cards < 0 OR v_red_cards < 0 OR possession NOT BETWEEN 0 AND 100 THEN 4
    END AS code,
    CASE
      WHEN bad_fixture_id THEN 'fixture_id'
      WHEN bad_team_id THEN 'team_id'
      WHEN bad_team_name THEN 'team_name'
      WHEN bad_shots_on_goal THEN 'shots_on_goal'
      WHEN bad_total_shots THEN 'total_shots'
      WHEN bad_fouls THEN 'fouls'
      WHEN bad_corner_kicks THEN 'corner_kicks'
      WHEN bad_offsides THEN 'offsides'
      WHEN bad_ball_possession THEN 'ball_possession'
      WHEN bad_yellow_cards THEN 'yellow_cards'
      WHEN bad_red_cards THEN 'red_cards'
      WHEN bad_expected_goals THEN 'expected_goals'
      WHEN bad_is_home THEN 'is_home'
      WHEN bad_matchday_number THEN 'matchday_number'
      WHEN v_shots_on_goal NOT BETWEEN 0 AND 255 THEN 'shots_on_goal'
      WHEN v_total_shots NOT BETWEEN 0 AND 255 THEN 'total_shots'
      WHEN v_fouls NOT BETWEEN 0 AND 255 THEN 'fouls'
      WHEN v_corner_kicks NOT BETWEEN 0 AND 255 THEN 'corner_kicks'
      WHEN v_offsides NOT BETWEEN 0 AND 255 THEN 'offsides'
      WHEN v_yellow_cards NOT BETWEEN 0 AND 255 THEN 'yellow_cards'
      WHEN v_red_cards NOT BETWEEN 0 AND 255 THEN 'red_cards'
      WHEN v_shots_on_goal < 0 THEN 'shots_on_goal'
      WHEN v_total_shots < 0 THEN 'total_shots'
      WHEN v_fouls < 0 THEN 'fouls'
      WHEN v_corner_kicks < 0 THEN 'corner_kicks'
      WHEN v_offsides < 0 THEN 'offsides'
      WHEN possession NOT BETWEEN 0 AND 100 THEN 'ball_possession'
      WHEN v_yellow_cards < 0 THEN 'yellow_cards'
      WHEN v_red_cards < 0 THEN 'red_cards'
    END AS col
  FROM typed t
),
loaded AS (SELECT DISTINCT match_id, club_id FROM typed WHERE folder = 'main'),
routed AS (
  SELECT c.*, l.match_id IS NOT NULL AS dup,
    CASE WHEN l.match_id IS NOT NULL THEN 'duplicate' WHEN code IS NOT NULL THEN 'rejected' ELSE 'inserted' END AS route,
    CASE WHEN l.match_id IS NULL THEN code END AS error_code,
    CASE WHEN l.match_id IS NULL THEN col END AS error_column
  FROM checked c LEFT JOIN loaded l ON l.match_id = c.match_id AND l.club_id = c.club_id
  WHERE c.folder = 'additional'
)
SELECT 'team_match_stats' AS target, route, error_code FROM routed
)
SELECT target, route, error_code, count(*) AS rows FROM (SELECT * FROM m UNION ALL SELECT * FROM s) GROUP BY target, route, error_code
