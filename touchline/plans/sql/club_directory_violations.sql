-- Directory rows breaking a clubs rule; the first failing column in table order.
WITH d AS (SELECT *, count(*) OVER (PARTITION BY club_id) AS n FROM club_directory)
SELECT club_id, club_name,
  CASE WHEN club_id IS NULL OR n > 1 THEN 'club_id' WHEN club_name IS NULL OR length(club_name) > 50 THEN 'club_name'
       ELSE 'name_abbreviation' END AS error_column,
  CASE WHEN club_id IS NULL OR n > 1 THEN 'primary_key' WHEN club_name IS NULL THEN 'not_null' ELSE 'width' END AS error_rule
FROM d
WHERE club_id IS NULL OR n > 1 OR club_name IS NULL OR length(club_name) > 50 OR length(name_abbreviation) > 3
