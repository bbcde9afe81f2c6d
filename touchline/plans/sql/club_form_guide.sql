-- Each club's last five results (oldest first) and their points after every played fixture of its league season.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
played AS (SELECT * FROM latest WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL),
sides AS (
  SELECT league_id, season, fixture_id, fixture_date, home_team_id AS club_id, goals_home AS gf, goals_away AS ga FROM played
  UNION ALL SELECT league_id, season, fixture_id, fixture_date, away_team_id, goals_away, goals_home FROM played
),
rated AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS r,
    CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS p
  FROM sides
)
SELECT league_id, season, club_id, fixture_id, CAST(substr(fixture_date, 1, 10) AS DATE) AS match_date,
  CAST(row_number() OVER w AS INTEGER) AS games,
  coalesce(lag(r, 4) OVER w, '') || coalesce(lag(r, 3) OVER w, '') || coalesce(lag(r, 2) OVER w, '')
    || coalesce(lag(r, 1) OVER w, '') || r AS form,
  sum(p) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_points
FROM rated
WINDOW w AS (PARTITION BY league_id, season, club_id ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id)
