-- Shares of home wins, draws and away wins and mean goals per side, per league season.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results) WHERE rn = 1
),
played AS (SELECT * FROM latest WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL)
SELECT league_id, season, count(*) AS matches,
  avg(CASE WHEN goals_home > goals_away THEN 1.0 ELSE 0.0 END) AS home_win_share,
  avg(CASE WHEN goals_home = goals_away THEN 1.0 ELSE 0.0 END) AS draw_share,
  avg(CASE WHEN goals_home < goals_away THEN 1.0 ELSE 0.0 END) AS away_win_share,
  avg(goals_home) AS mean_home_goals, avg(goals_away) AS mean_away_goals
FROM played GROUP BY league_id, season
