-- Every staged team-stat row typed by the fixed schema, with the fields that do not parse.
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
    trim(coalesce(is_home, '')) <> '' AND home_flag IS NULL AS bad_is_home,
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
)
SELECT source_file, line_no, folder, match_id, club_id, home_flag AS is_home, v_shots_on_goal AS shots_on_goal, v_total_shots AS total_shots, v_fouls AS fouls, v_corner_kicks AS corner_kicks, v_offsides AS offsides, possession AS ball_possession, v_yellow_cards AS yellow_cards, v_red_cards AS red_cards, xg AS expected_goals, md AS matchday_number,
  concat_ws(',', CASE WHEN bad_fixture_id THEN 'fixture_id' END, CASE WHEN bad_team_id THEN 'team_id' END, CASE WHEN bad_team_name THEN 'team_name' END, CASE WHEN bad_shots_on_goal THEN 'shots_on_goal' END, CASE WHEN bad_total_shots THEN 'total_shots' END, CASE WHEN bad_fouls THEN 'fouls' END, CASE WHEN bad_corner_kicks THEN 'corner_kicks' END, CASE WHEN bad_offsides THEN 'offsides' END, CASE WHEN bad_ball_possession THEN 'ball_possession' END, CASE WHEN bad_yellow_cards THEN 'yellow_cards' END, CASE WHEN bad_red_cards THEN 'red_cards' END, CASE WHEN bad_expected_goals THEN 'expected_goals' END, CASE WHEN bad_is_home THEN 'is_home' END, CASE WHEN bad_matchday_number THEN 'matchday_number' END) AS bad_fields
FROM checked
