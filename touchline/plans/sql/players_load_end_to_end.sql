-- Each league player with a broken rule: widths, ranges, and keys that several prepared rows share.
WITH latest_cards AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.*, d.club_id,
    CASE WHEN strpos(l.name, ' ') = 0 OR substr(l.name, strpos(l.name, ' ') + 1) = '' THEN ''
         ELSE substr(l.name, 1, strpos(l.name, ' ') - 1) END AS player_name,
    CASE WHEN strpos(l.name, ' ') = 0 THEN l.name
         WHEN substr(l.name, strpos(l.name, ' ') + 1) = '' THEN substr(l.name, 1, strpos(l.name, ' ') - 1)
         ELSE substr(l.name, strpos(l.name, ' ') + 1) END AS player_surname
  FROM latest_cards l JOIN club_directory d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
),
valued AS (
  SELECT r.*, v.market_value_in_eur AS listed
  FROM resolved r LEFT JOIN player_values v
    ON coalesce(v.player_name, '') = r.player_name AND v.player_surname = r.player_surname
),
found AS (
  SELECT row_seq, club_id, 'range' AS rule, 'pace' AS column_name, player_name, player_surname, pace NOT BETWEEN 1 AND 99 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'range' AS rule, 'shooting' AS column_name, player_name, player_surname, shooting NOT BETWEEN 1 AND 99 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'range' AS rule, 'passing' AS column_name, player_name, player_surname, passing NOT BETWEEN 1 AND 99 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'range' AS rule, 'dribbling' AS column_name, player_name, player_surname, dribbling NOT BETWEEN 1 AND 99 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'range' AS rule, 'defending' AS column_name, player_name, player_surname, defending NOT BETWEEN 1 AND 99 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'range' AS rule, 'physicality' AS column_name, player_name, player_surname, physicality NOT BETWEEN 1 AND 99 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'width' AS rule, 'player_name' AS column_name, player_name, player_surname, length(player_name) > 50 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'width' AS rule, 'player_surname' AS column_name, player_name, player_surname, length(player_surname) > 50 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'width' AS rule, 'nationality' AS column_name, player_name, player_surname, length(nation) > 50 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'width' AS rule, 'position' AS column_name, player_name, player_surname, length(main_position) > 3 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'primary_key' AS rule, 'player_id' AS column_name, player_name, player_surname, count(*) OVER (PARTITION BY row_seq, club_id) > 1 AS broken FROM valued
  UNION ALL SELECT row_seq, club_id, 'range' AS rule, 'height' AS column_name, player_name, player_surname, TRY_CAST(trim(substr(height, 1, 3)) AS INTEGER) > 255 AS broken FROM valued
)
SELECT row_seq, club_id, rule, column_name, player_name, player_surname, count(*) AS rows FROM found WHERE broken
GROUP BY ALL
