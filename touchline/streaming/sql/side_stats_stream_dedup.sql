-- Each distinct row of either side table once, with how often it was delivered.
SELECT 'home' AS side, fixture_id, home_team_id AS team_id, home_team_name AS team_name, shots_on_goal, shots_off_goal,
  total_shots, blocked_shots, shots_insidebox, shots_outsidebox, fouls, corner_kicks, offsides, ball_possession,
  yellow_cards, red_cards, goalkeeper_saves, total_passes, passes_accurate, passes_pct, expected_goals, count(*) AS copies
FROM home_team_stats GROUP BY ALL
UNION ALL
SELECT 'away', fixture_id, away_team_id, away_team_name, shots_on_goal, shots_off_goal,
  total_shots, blocked_shots, shots_insidebox, shots_outsidebox, fouls, corner_kicks, offsides, ball_possession,
  yellow_cards, red_cards, goalkeeper_saves, total_passes, passes_accurate, passes_pct, expected_goals, count(*)
FROM away_team_stats GROUP BY ALL
