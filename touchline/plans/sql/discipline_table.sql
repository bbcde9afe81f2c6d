-- Fouls and cards per club season from the prepared statistics (repeats removed) of fixtures in the results.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
stats AS (
  SELECT DISTINCT fixture_id AS match_id, home_team_id AS club_id, true AS is_home,
    coalesce(shots_on_goal, 0) AS shots_on_goal, coalesce(total_shots, 0) AS total_shots, coalesce(fouls, 0) AS fouls,
    coalesce(corner_kicks, 0) AS corner_kicks, coalesce(offsides, 0) AS offsides,
    CASE WHEN regexp_full_match(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1), '-?[0-9]+')
         THEN CAST(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1) AS INTEGER) END AS ball_possession,
    coalesce(yellow_cards, 0) AS yellow_cards, coalesce(red_cards, 0) AS red_cards, expected_goals
  FROM home_team_stats
  UNION
  SELECT DISTINCT fixture_id, away_team_id, false,
    coalesce(shots_on_goal, 0), coalesce(total_shots, 0), coalesce(fouls, 0), coalesce(corner_kicks, 0), coalesce(offsides, 0),
    CASE WHEN regexp_full_match(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1), '-?[0-9]+')
         THEN CAST(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1) AS INTEGER) END,
    coalesce(yellow_cards, 0), coalesce(red_cards, 0), expected_goals
  FROM away_team_stats
),
rows AS (SELECT s.*, l.season FROM stats s JOIN latest l ON l.fixture_id = s.match_id)
SELECT club_id, season, count(*) AS matches, sum(fouls) AS fouls, sum(yellow_cards) AS yellow_cards,
  sum(red_cards) AS red_cards, (sum(yellow_cards) + sum(red_cards)) / count(*) AS cards_per_match
FROM rows GROUP BY club_id, season
