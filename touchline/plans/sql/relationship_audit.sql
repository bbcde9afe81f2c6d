-- Orphans and one-to-one breaches of the model's drawn relationships over the raw tables.
WITH n_ref AS (SELECT count(*) AS n FROM referee_sheet),
ref AS (
  SELECT CASE WHEN regexp_full_match(trim(referee_id), '-?[0-9]+') THEN TRY_CAST(trim(referee_id) AS BIGINT) END AS r
  FROM staged_matches WHERE trim(coalesce(referee_id, '')) <> ''
)
SELECT 'results_home_club' AS relationship, (SELECT count(*) FROM fixture_results WHERE home_team_id NOT IN (SELECT club_id FROM club_directory)) AS orphans, 0 AS breaches
UNION ALL SELECT 'results_away_club', (SELECT count(*) FROM fixture_results WHERE away_team_id NOT IN (SELECT club_id FROM club_directory)), 0
UNION ALL SELECT 'home_stats_fixture', (SELECT count(*) FROM home_team_stats WHERE fixture_id NOT IN (SELECT fixture_id FROM fixture_results)), 0
UNION ALL SELECT 'away_stats_fixture', (SELECT count(*) FROM away_team_stats WHERE fixture_id NOT IN (SELECT fixture_id FROM fixture_results)), 0
UNION ALL SELECT 'manager_club',
  (SELECT count(*) FROM manager_sheet WHERE club <> '' AND club NOT IN (SELECT club_name FROM club_directory WHERE club_name IS NOT NULL)),
  (SELECT count(*) FROM (SELECT club FROM manager_sheet WHERE club IN (SELECT club_name FROM club_directory) GROUP BY club HAVING count(*) > 1))
UNION ALL SELECT 'stadium_club',
  (SELECT count(*) FROM stadium_sheet WHERE club <> '' AND club NOT IN (SELECT club_name FROM club_directory WHERE club_name IS NOT NULL)),
  (SELECT count(*) FROM (SELECT club FROM stadium_sheet WHERE club IN (SELECT club_name FROM club_directory) GROUP BY club HAVING count(*) > 1))
UNION ALL SELECT 'card_club',
  (SELECT count(*) FROM player_cards WHERE league = 'Premier Tier' AND club <> '' AND club NOT IN (SELECT club_name FROM club_directory WHERE club_name IS NOT NULL)), 0
UNION ALL SELECT 'staged_referee', (SELECT count(*) FROM ref WHERE r IS NOT NULL AND (r < 0 OR r >= (SELECT n FROM n_ref))), 0
