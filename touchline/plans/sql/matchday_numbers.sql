-- Kickoff order within each league season of the latest deliveries, cut into matchdays of ten.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
ordered AS (
  SELECT fixture_id, league_id, season,
    row_number() OVER (PARTITION BY league_id, season ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id) AS position
  FROM latest
)
SELECT fixture_id, league_id, season, position, CAST((position - 1) // 10 + 1 AS INTEGER) AS matchday_number FROM ordered
