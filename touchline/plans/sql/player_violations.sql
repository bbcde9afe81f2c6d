-- Breaches of the players and attributes rules among resolved 'Premier Tier' players, per rule and column.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.*, d.club_id,
    CASE WHEN strpos(l.name, ' ') = 0 OR substr(l.name, strpos(l.name, ' ') + 1) = '' THEN ''
         ELSE substr(l.name, 1, strpos(l.name, ' ') - 1) END AS given,
    CASE WHEN strpos(l.name, ' ') = 0 THEN l.name
         WHEN substr(l.name, strpos(l.name, ' ') + 1) = '' THEN substr(l.name, 1, strpos(l.name, ' ') - 1)
         ELSE substr(l.name, strpos(l.name, ' ') + 1) END AS surname
  FROM latest l JOIN club_directory d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
),
breaches AS (
  SELECT 'width' AS rule, 'player_name' AS column_name FROM resolved WHERE length(given) > 50
  UNION ALL SELECT 'width', 'player_surname' FROM resolved WHERE length(surname) > 50
  UNION ALL SELECT 'width', 'nationality' FROM resolved WHERE length(nation) > 50
  UNION ALL SELECT 'width', 'position' FROM resolved WHERE length(main_position) > 3
  UNION ALL SELECT 'conversion', 'height' FROM resolved WHERE height IS NOT NULL AND NOT regexp_full_match(substr(height, 1, 3), '[0-9]{3}')
  UNION ALL SELECT 'range', 'pace' FROM resolved WHERE pace NOT BETWEEN 1 AND 99
  UNION ALL SELECT 'range', 'shooting' FROM resolved WHERE shooting NOT BETWEEN 1 AND 99
  UNION ALL SELECT 'range', 'passing' FROM resolved WHERE passing NOT BETWEEN 1 AND 99
  UNION ALL SELECT 'range', 'dribbling' FROM resolved WHERE dribbling NOT BETWEEN 1 AND 99
  UNION ALL SELECT 'range', 'defending' FROM resolved WHERE defending NOT BETWEEN 1 AND 99
  UNION ALL SELECT 'range', 'physicality' FROM resolved WHERE physicality NOT BETWEEN 1 AND 99
)
SELECT rule, column_name, count(*) AS rows FROM breaches GROUP BY rule, column_name
