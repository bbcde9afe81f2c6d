-- Rows of each warehouse table built from the raw inputs, and how many of them break its declared keys and checks.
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
),
latest_cards AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.*, d.club_id,
    CASE WHEN strpos(l.name, ' ') = 0 OR substr(l.name, strpos(l.name, ' ') + 1) = '' THEN ''
         ELSE substr(l.name, 1, strpos(l.name, ' ') - 1) END AS player_name,
    CASE WHEN strpos(l.name, ' ') = 0 THEN l.name
         WHEN substr(l.name, strpos(l.name, ' ') + 1) = '' THEN substr(l.name, 1, strpos(l.name, ' ') - 1)
         ELSE substr(l.name, strpos(l.name, ' ') + 1) END AS player_surname
  FROM latest_cards l JOIN club_directory d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
),
valued AS (
  SELECT r.*, v.market_value_in_eur AS listed
  FROM resolved r LEFT JOIN player_values v
    ON coalesce(v.player_name, '') = r.player_name AND v.player_surname = r.player_surname
),
clubs AS (
  SELECT d.club_id, d.club_name FROM club_directory d
  LEFT JOIN manager_sheet m ON m.club = d.club_name LEFT JOIN stadium_sheet s ON s.club = d.club_name
)
SELECT 'referees' AS table_name, count(*) AS rows, 0 AS repeated_keys, 0 AS missing_values, 0 AS orphans, 0 AS check_breaches FROM referee_sheet
UNION ALL SELECT 'managers', count(*), 0, 0, 0, 0 FROM manager_sheet
UNION ALL SELECT 'stadiums', count(*), 0, 0, 0, count(*) FILTER (capacity < 1) FROM stadium_sheet
UNION ALL SELECT 'clubs', count(*), count(*) - count(DISTINCT club_id), count(*) FILTER (club_name IS NULL), 0, 0 FROM clubs
UNION ALL SELECT 'players', count(*), count(*) - count(DISTINCT (row_seq, club_id)), 0, 0, 0 FROM valued
UNION ALL SELECT 'player_attributes', count(*), 0, 0, 0, count(*) FILTER (pace NOT BETWEEN 1 AND 99 OR shooting NOT BETWEEN 1 AND 99 OR passing NOT BETWEEN 1 AND 99 OR dribbling NOT BETWEEN 1 AND 99 OR defending NOT BETWEEN 1 AND 99 OR physicality NOT BETWEEN 1 AND 99) FROM valued
UNION ALL SELECT 'matches', count(*), 0, count(*) FILTER (home_team_id IS NULL OR away_team_id IS NULL OR referee_id IS NULL), 0,
  count(*) FILTER (home_team_goals < 0 OR away_team_goals < 0 OR matchday_number NOT BETWEEN 0 AND 38) FROM prepared
UNION ALL SELECT 'team_match_stats', count(*), 0, count(*) FILTER (match_id IS NULL OR club_id IS NULL), 0,
  count(*) FILTER (shots_on_goal < 0 OR total_shots < 0 OR fouls < 0 OR corner_kicks < 0 OR ball_possession NOT BETWEEN 0 AND 100)
  FROM prepared_stats WHERE load_part IS NOT NULL
