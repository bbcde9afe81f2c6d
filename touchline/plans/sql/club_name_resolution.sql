-- Club texts that equal no directory name, and the clubs they mean apart from case, spare spaces and a final ' F.C.'.
WITH texts AS (
  SELECT 'manager' AS source, club AS club_text FROM manager_sheet
  UNION ALL SELECT 'stadium', club FROM stadium_sheet
  UNION ALL SELECT 'card', club FROM player_cards
),
lost AS (
  SELECT source, club_text, count(*) AS rows FROM texts
  WHERE club_text NOT IN (SELECT club_name FROM club_directory WHERE club_name IS NOT NULL) GROUP BY ALL
)
SELECT source, club_text, rows, count(d.club_id) AS candidates,
  CASE WHEN count(d.club_id) = 1 THEN min(d.club_id) END AS club_id, CASE WHEN count(d.club_id) = 1 THEN min(d.club_name) END AS club_name
FROM lost LEFT JOIN club_directory d ON regexp_replace(regexp_replace(trim(lower(d.club_name)), ' +', ' ', 'g'), ' f\.c\.$', '') = regexp_replace(regexp_replace(trim(lower(club_text)), ' +', ' ', 'g'), ' f\.c\.$', '')
GROUP BY source, club_text, rows
