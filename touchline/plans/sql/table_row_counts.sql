-- Row count of every input table.
SELECT 'fixture_results' AS table_name, count(*) AS rows FROM fixture_results
UNION ALL SELECT 'home_team_stats', count(*) FROM home_team_stats
UNION ALL SELECT 'away_team_stats', count(*) FROM away_team_stats
UNION ALL SELECT 'player_cards', count(*) FROM player_cards
UNION ALL SELECT 'player_values', count(*) FROM player_values
UNION ALL SELECT 'club_directory', count(*) FROM club_directory
UNION ALL SELECT 'manager_sheet', count(*) FROM manager_sheet
UNION ALL SELECT 'stadium_sheet', count(*) FROM stadium_sheet
UNION ALL SELECT 'referee_sheet', count(*) FROM referee_sheet
UNION ALL SELECT 'staged_matches', count(*) FROM staged_matches
UNION ALL SELECT 'staged_team_stats', count(*) FROM staged_team_stats
