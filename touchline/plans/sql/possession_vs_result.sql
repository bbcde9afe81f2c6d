-- Win, draw and loss shares of a side by possession band, over prepared stat rows of played fixtures.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
played AS (SELECT * FROM latest WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL),
outcome AS (
  SELECT fixture_id AS match_id, league_id, season, home_team_id AS club_id, goals_home AS gf, goals_away AS ga FROM played
  UNION ALL SELECT fixture_id, league_id, season, away_team_id, goals_away, goals_home FROM played
),
stats AS (
  SELECT DISTINCT fixture_id AS match_id, home_team_id AS club_id, true AS is_home,
    coalesce(shots_on_goal, 0) AS a, coalesce(total_shots, 0) AS b, coalesce(fouls, 0) AS c, coalesce(corner_kicks, 0) AS d,
    coalesce(offsides, 0) AS e,
    CASE WHEN regexp_full_match(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1), '-?[0-9]+')
         THEN CAST(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1) AS INTEGER) END AS possession,
    coalesce(yellow_cards, 0) AS f, coalesce(red_cards, 0) AS g, expected_goals
  FROM home_team_stats
  UNION
  SELECT DISTINCT fixture_id, away_team_id, false,
    coalesce(shots_on_goal, 0), coalesce(total_shots, 0), coalesce(fouls, 0), coalesce(corner_kicks, 0), coalesce(offsides, 0),
    CASE WHEN regexp_full_match(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1), '-?[0-9]+')
         THEN CAST(substr(trim(ball_possession), 1, length(trim(ball_possession)) - 1) AS INTEGER) END,
    coalesce(yellow_cards, 0), coalesce(red_cards, 0), expected_goals
  FROM away_team_stats
),
banded AS (
  SELECT o.league_id, o.season, o.gf, o.ga,
    CASE WHEN s.possession BETWEEN 0 AND 39 THEN '0-39' WHEN s.possession BETWEEN 40 AND 49 THEN '40-49'
         WHEN s.possession BETWEEN 50 AND 59 THEN '50-59' WHEN s.possession BETWEEN 60 AND 100 THEN '60-100' ELSE 'other' END AS possession_band
  FROM stats s JOIN outcome o USING (match_id, club_id)
  WHERE s.possession IS NOT NULL
)
SELECT league_id, season, possession_band, count(*) AS sides,
  avg(CASE WHEN gf > ga THEN 1.0 ELSE 0.0 END) AS win_share,
  avg(CASE WHEN gf = ga THEN 1.0 ELSE 0.0 END) AS draw_share,
  avg(CASE WHEN gf < ga THEN 1.0 ELSE 0.0 END) AS loss_share
FROM banded GROUP BY ALL
