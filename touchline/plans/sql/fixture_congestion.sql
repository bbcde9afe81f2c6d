-- Days of rest between a club's consecutive fixtures (latest deliveries, kickoff order), per club and league season.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
sides AS (
  SELECT fixture_id, league_id, season, fixture_date, home_team_id AS club_id FROM latest
  UNION ALL SELECT fixture_id, league_id, season, fixture_date, away_team_id FROM latest
),
rested AS (
  SELECT *, CAST(substr(fixture_date, 1, 10) AS DATE) - lag(CAST(substr(fixture_date, 1, 10) AS DATE)) OVER (
    PARTITION BY league_id, season, club_id ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id) AS rest
  FROM sides
)
SELECT league_id, season, club_id, count(*) AS fixtures, min(rest) AS min_rest_days, avg(rest) AS avg_rest_days,
  sum(CASE WHEN rest < 3 THEN 1 ELSE 0 END) AS short_rests
FROM rested GROUP BY league_id, season, club_id
