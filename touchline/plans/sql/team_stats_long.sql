-- Home and away statistic rows stacked, repeats kept, with the fixture's matchday.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
days AS (
  SELECT fixture_id, CAST((row_number() OVER (PARTITION BY league_id, season ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id) - 1) // 10 + 1 AS INTEGER) AS matchday_number
  FROM latest
),
stacked AS (
  SELECT fixture_id, home_team_id AS team_id, home_team_name AS team_name, true AS is_home, shots_on_goal, total_shots, fouls,
    corner_kicks, offsides, ball_possession, yellow_cards, red_cards, expected_goals FROM home_team_stats
  UNION ALL
  SELECT fixture_id, away_team_id, away_team_name, false, shots_on_goal, total_shots, fouls,
    corner_kicks, offsides, ball_possession, yellow_cards, red_cards, expected_goals FROM away_team_stats
)
SELECT s.*, d.matchday_number FROM stacked s LEFT JOIN days d USING (fixture_id)
