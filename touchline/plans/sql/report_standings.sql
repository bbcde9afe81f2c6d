-- League table per league season over the latest deliveries with both goals present.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
played AS (SELECT * FROM latest WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL),
sides AS (
  SELECT league_id, season, home_team_id AS club_id, goals_home AS gf, goals_away AS ga FROM played
  UNION ALL SELECT league_id, season, away_team_id, goals_away, goals_home FROM played
),
tally AS (
  SELECT league_id, season, club_id, count(*) AS played,
    sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS won, sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS drawn,
    sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM sides GROUP BY league_id, season, club_id
)
SELECT league_id, season, club_id, played, won, drawn, lost, goals_for, goals_against,
  goals_for - goals_against AS goal_difference, 3 * won + drawn AS points,
  CAST(rank() OVER (PARTITION BY league_id, season ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS position
FROM tally
