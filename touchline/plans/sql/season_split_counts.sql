-- Prepared matches and team-stat rows per load part (matchday below 30, 30 or more, none).
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
days AS (
  SELECT fixture_id, (row_number() OVER (PARTITION BY league_id, season ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id) - 1) // 10 + 1 AS md
  FROM latest
),
parts AS (SELECT fixture_id, CASE WHEN md < 30 THEN 'initial' ELSE 'later' END AS load_part FROM days),
stats AS (SELECT fixture_id FROM home_team_stats UNION ALL SELECT fixture_id FROM away_team_stats)
SELECT 'matches' AS entity, load_part, count(*) AS rows FROM parts GROUP BY load_part
UNION ALL
SELECT 'team_stats', coalesce(p.load_part, 'none'), count(*) FROM stats s LEFT JOIN parts p USING (fixture_id) GROUP BY 2
