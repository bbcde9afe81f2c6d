-- Expected goals against goals scored per club season, over played fixtures whose side row has expected goals.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
played AS (SELECT * FROM latest WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL),
goals AS (
  SELECT fixture_id, season, home_team_id AS club_id, goals_home AS gf FROM played
  UNION ALL SELECT fixture_id, season, away_team_id, goals_away FROM played
),
sides AS (
  SELECT DISTINCT fixture_id, 'h' AS s, home_team_id AS club_id, home_team_name, shots_on_goal, shots_off_goal, total_shots,
    blocked_shots, shots_insidebox, shots_outsidebox, fouls, corner_kicks, offsides, ball_possession, yellow_cards,
    red_cards, goalkeeper_saves, total_passes, passes_accurate, passes_pct, expected_goals FROM home_team_stats
  UNION ALL
  SELECT DISTINCT fixture_id, 'a', away_team_id, away_team_name, shots_on_goal, shots_off_goal, total_shots,
    blocked_shots, shots_insidebox, shots_outsidebox, fouls, corner_kicks, offsides, ball_possession, yellow_cards,
    red_cards, goalkeeper_saves, total_passes, passes_accurate, passes_pct, expected_goals FROM away_team_stats
),
xg AS (
  SELECT fixture_id, club_id, avg(expected_goals) AS xg FROM sides WHERE expected_goals IS NOT NULL GROUP BY fixture_id, club_id
)
SELECT g.club_id, g.season, count(*) AS fixtures, sum(x.xg) AS xg, sum(g.gf) AS goals, sum(g.gf) - sum(x.xg) AS difference
FROM xg x JOIN goals g ON g.fixture_id = x.fixture_id AND g.club_id = x.club_id
GROUP BY g.club_id, g.season
