-- One row per fixture: the delivery with the latest ingested_at.
SELECT fixture_id, league_id, season, fixture_date, home_team_id, home_team_name, home_winner, away_team_id,
       away_team_name, away_winner, goals_home, goals_away, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY ingested_at DESC, league_id DESC NULLS LAST, season DESC NULLS LAST, fixture_date DESC NULLS LAST, home_team_id DESC NULLS LAST, home_team_name DESC NULLS LAST, home_winner DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST, away_winner DESC NULLS LAST, goals_home DESC NULLS LAST, goals_away DESC NULLS LAST) AS rn FROM fixture_results)
WHERE rn = 1
