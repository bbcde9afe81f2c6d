-- Side rows whose fixture the results lack, and results fixtures with no row in a side table.
SELECT fixture_id, 'home' AS side, 'orphan' AS problem, count(*) AS rows FROM home_team_stats
WHERE fixture_id NOT IN (SELECT fixture_id FROM fixture_results) GROUP BY fixture_id
UNION ALL
SELECT fixture_id, 'away', 'orphan', count(*) FROM away_team_stats
WHERE fixture_id NOT IN (SELECT fixture_id FROM fixture_results) GROUP BY fixture_id
UNION ALL
SELECT DISTINCT fixture_id, 'home', 'missing', 0 FROM fixture_results
WHERE fixture_id NOT IN (SELECT fixture_id FROM home_team_stats)
UNION ALL
SELECT DISTINCT fixture_id, 'away', 'missing', 0 FROM fixture_results
WHERE fixture_id NOT IN (SELECT fixture_id FROM away_team_stats)
