-- One row per side row: counts zero-filled, possession as an integer, matchday and load part of the fixture.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
numbered AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY league_id, season ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id) - 1) // 10 + 1 AS INTEGER) AS matchday_number
  FROM latest
),
prepared AS (
  SELECT fixture_id AS match_id, league_id, season, CAST(substr(fixture_date, 1, 10) AS DATE) AS match_date,
    substr(fixture_date, 12, 8) AS match_time, home_team_id, away_team_id, goals_home AS home_team_goals,
    goals_away AS away_team_goals,
    CAST(floor(('0x' || substr(md5(concat_ws('|', '42', 'referee', CAST(fixture_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0
      * (SELECT count(*) FROM referee_sheet)) AS BIGINT) AS referee_id,
    matchday_number, CASE WHEN matchday_number < 30 THEN 'initial' ELSE 'later' END AS load_part
  FROM numbered
),
stats AS (
  SELECT fixture_id AS match_id, home_team_id AS club_id, true AS is_home,
    coalesce(shots_on_goal, 0) AS shots_on_goal, coalesce(total_shots, 0) AS total_shots, coalesce(fouls, 0) AS fouls,
    coalesce(corner_kicks, 0) AS corner_kicks, coalesce(offsides, 0) AS offsides,
    CASE WHEN regexp_full_match(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1), '-?[0-9]+')
         THEN CAST(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1) AS INTEGER) END AS ball_possession,
    coalesce(yellow_cards, 0) AS yellow_cards, coalesce(red_cards, 0) AS red_cards, expected_goals
  FROM home_team_stats
  UNION ALL
  SELECT fixture_id, away_team_id, false,
    coalesce(shots_on_goal, 0), coalesce(total_shots, 0), coalesce(fouls, 0), coalesce(corner_kicks, 0), coalesce(offsides, 0),
    CASE WHEN regexp_full_match(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1), '-?[0-9]+')
         THEN CAST(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1) AS INTEGER) END,
    coalesce(yellow_cards, 0), coalesce(red_cards, 0), expected_goals
  FROM away_team_stats
),
prepared_stats AS (
  SELECT s.*, p.matchday_number, p.load_part FROM stats s LEFT JOIN prepared p USING (match_id)
)
SELECT * FROM prepared_stats
