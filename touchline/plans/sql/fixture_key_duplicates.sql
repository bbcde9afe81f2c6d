-- Fixture ids delivered more than once; versions compared over every column but ingested_at.
WITH versions AS (
  SELECT fixture_id, count(*) AS variants FROM (
    SELECT DISTINCT fixture_id, league_id, season, fixture_date, home_team_id, home_team_name, home_winner,
           away_team_id, away_team_name, away_winner, goals_home, goals_away FROM fixture_results
  ) GROUP BY fixture_id
)
SELECT r.fixture_id, count(*) AS copies, any_value(v.variants) AS variants, any_value(v.variants) > 1 AS conflicting,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM fixture_results r JOIN versions v USING (fixture_id)
GROUP BY r.fixture_id HAVING count(*) > 1
