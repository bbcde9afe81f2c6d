-- Matches per referee (drawn with seed 42) and league season, distinct clubs seen and the most matches with one club.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
m AS (
  SELECT league_id, season, home_team_id, away_team_id,
    CAST(floor(('0x' || substr(md5(concat_ws('|', '42', 'referee', CAST(fixture_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0
      * (SELECT count(*) FROM referee_sheet)) AS BIGINT) AS referee_id
  FROM latest
),
per_club AS (
  SELECT referee_id, league_id, season, club_id, count(*) AS n FROM (
    SELECT referee_id, league_id, season, home_team_id AS club_id FROM m
    UNION ALL SELECT referee_id, league_id, season, away_team_id FROM m
  ) GROUP BY ALL
)
SELECT t.referee_id, t.league_id, t.season, t.matches, c.clubs, c.busiest_club_matches
FROM (SELECT referee_id, league_id, season, count(*) AS matches FROM m GROUP BY ALL) t
JOIN (SELECT referee_id, league_id, season, count(*) AS clubs, max(n) AS busiest_club_matches FROM per_club GROUP BY ALL) c
  USING (referee_id, league_id, season)
