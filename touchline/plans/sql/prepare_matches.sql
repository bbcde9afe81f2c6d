-- Warehouse match rows of the latest deliveries: local date and time, matchday, referee drawn with seed 42, load part.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
numbered AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY league_id, season ORDER BY substr(fixture_date, 1, 10), substr(fixture_date, 12, 8), fixture_id) - 1) // 10 + 1 AS INTEGER) AS matchday_number
  FROM latest
),
prepared AS (
  SELECT fixture_id AS match_id, league_id, season, CAST(substr(fixture_date, 1, 10) AS DATE) AS match_date,
    substr(fixture_date, 12, 8) AS match_time, home_team_id, away_team_id, goals_home AS home_team_goals,
    goals_away AS away_team_goals,
    CAST(floor(('0x' || substr(md5(concat_ws('|', '42', 'referee', CAST(fixture_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0
      * (SELECT count(*) FROM referee_sheet)) AS BIGINT) AS referee_id,
    matchday_number, CASE WHEN matchday_number < 30 THEN 'initial' ELSE 'later' END AS load_part
  FROM numbered
)
SELECT * FROM prepared
