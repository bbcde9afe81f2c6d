-- Feed names that differ from the directory name of the same id.
WITH names AS (
  SELECT home_team_id AS team_id, home_team_name AS feed_name FROM fixture_results
  UNION ALL SELECT away_team_id, away_team_name FROM fixture_results
),
pairs AS (SELECT team_id, feed_name, count(*) AS rows FROM names GROUP BY team_id, feed_name)
SELECT p.team_id, p.feed_name, d.club_name,
  CASE WHEN d.club_id IS NULL THEN 'unknown_id'
       WHEN lower(trim(p.feed_name)) = lower(trim(d.club_name)) THEN 'case_or_space'
       ELSE 'different' END AS kind,
  p.rows
FROM pairs p LEFT JOIN club_directory d ON d.club_id = p.team_id
WHERE d.club_id IS NULL OR p.feed_name IS DISTINCT FROM d.club_name
