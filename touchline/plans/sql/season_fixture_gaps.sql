-- Ordered pairs of clubs of a league season that have not met exactly once at the first one's ground.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
clubs AS (
  SELECT league_id, season, home_team_id AS club FROM latest UNION SELECT league_id, season, away_team_id FROM latest
),
pairs AS (
  SELECT h.league_id, h.season, h.club AS home_team_id, a.club AS away_team_id, count(l.fixture_id) AS scheduled,
    count(l.fixture_id) FILTER (l.goals_home IS NOT NULL AND l.goals_away IS NOT NULL) AS played
  FROM clubs h JOIN clubs a ON h.league_id = a.league_id AND h.season = a.season AND h.club <> a.club
  LEFT JOIN latest l ON l.league_id = h.league_id AND l.season = h.season AND l.home_team_id = h.club AND l.away_team_id = a.club
  GROUP BY ALL
)
SELECT *, CASE WHEN scheduled = 0 THEN 'missing' WHEN played = 0 THEN 'unplayed' ELSE 'repeated' END AS gap
FROM pairs WHERE played <> 1
