-- All-time record of every pair of clubs that met, the smaller id first.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
pairs AS (
  SELECT least(home_team_id, away_team_id) AS club_a, greatest(home_team_id, away_team_id) AS club_b,
    CASE WHEN home_team_id < away_team_id THEN goals_home ELSE goals_away END AS ag,
    CASE WHEN home_team_id < away_team_id THEN goals_away ELSE goals_home END AS bg
  FROM latest WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL
)
SELECT club_a, club_b, count(*) AS meetings, sum(CASE WHEN ag > bg THEN 1 ELSE 0 END) AS a_wins,
  sum(CASE WHEN ag < bg THEN 1 ELSE 0 END) AS b_wins, sum(CASE WHEN ag = bg THEN 1 ELSE 0 END) AS draws,
  sum(ag) AS a_goals, sum(bg) AS b_goals
FROM pairs GROUP BY club_a, club_b
