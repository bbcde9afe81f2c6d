-- Cumulative points, goal difference and position of every club after each matchday of its league season.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
numbered AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY league_id, season ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id) - 1) // 10 + 1 AS INTEGER) AS md
  FROM latest
),
played AS (SELECT * FROM numbered WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL),
sides AS (
  SELECT league_id, season, md, home_team_id AS club_id, goals_home AS gf, goals_away AS ga FROM played
  UNION ALL SELECT league_id, season, md, away_team_id, goals_away, goals_home FROM played
),
per_day AS (
  SELECT league_id, season, club_id, md, count(*) AS p,
    sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS pts, sum(gf - ga) AS gd, sum(gf) AS g
  FROM sides GROUP BY league_id, season, club_id, md
),
clubs AS (SELECT DISTINCT league_id, season, club_id FROM per_day),
last_day AS (SELECT league_id, season, max(md) AS last FROM per_day GROUP BY league_id, season),
grid AS (
  SELECT c.league_id, c.season, c.club_id, CAST(d.md AS INTEGER) AS md
  FROM clubs c JOIN last_day l USING (league_id, season), range(1, l.last + 1) AS d(md)
),
cum AS (
  SELECT g.league_id, g.season, g.club_id, g.md AS matchday_number,
    sum(coalesce(p.p, 0)) OVER w AS played, sum(coalesce(p.pts, 0)) OVER w AS points,
    sum(coalesce(p.gd, 0)) OVER w AS goal_difference, sum(coalesce(p.g, 0)) OVER w AS gf
  FROM grid g LEFT JOIN per_day p ON p.league_id = g.league_id AND p.season = g.season AND p.club_id = g.club_id AND p.md = g.md
  WINDOW w AS (PARTITION BY g.league_id, g.season, g.club_id ORDER BY g.md ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT league_id, season, club_id, matchday_number, played, points, goal_difference,
  CAST(rank() OVER (PARTITION BY league_id, season, matchday_number ORDER BY points DESC, goal_difference DESC, gf DESC) AS INTEGER) AS position
FROM cum
