-- Versions of each fixture with the time in which they were current.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fixture_id, ingested_at
    ORDER BY league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn
  FROM fixture_results
),
deliveries AS (
  SELECT fixture_id, ingested_at, league_id, season, CAST(substr(fixture_date, 1, 10) AS DATE) AS match_date, substr(fixture_date, 12, 8) AS match_time,
    home_team_id, away_team_id, goals_home AS home_team_goals, goals_away AS away_team_goals
  FROM ranked WHERE rn = 1
),
compared AS (
  SELECT *, row(league_id, season, match_date, match_time, home_team_id, away_team_id, home_team_goals, away_team_goals) IS DISTINCT FROM lag(row(league_id, season, match_date, match_time, home_team_id, away_team_id, home_team_goals, away_team_goals)) OVER (PARTITION BY fixture_id ORDER BY ingested_at)
    OR row_number() OVER (PARTITION BY fixture_id ORDER BY ingested_at) = 1 AS starts FROM deliveries
)
SELECT fixture_id, CAST(row_number() OVER f AS INTEGER) AS version, ingested_at AS valid_from, lead(ingested_at) OVER f AS valid_to, league_id, season, match_date, match_time, home_team_id, away_team_id, home_team_goals, away_team_goals
FROM compared WHERE starts WINDOW f AS (PARTITION BY fixture_id ORDER BY ingested_at)
