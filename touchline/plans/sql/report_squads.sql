-- Squad size, mean height, total value, mean age (as of 2024-08-01, draws with seed 42), manager and stadium per club.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.row_seq, d.club_id,
    CASE WHEN regexp_full_match(substr(l.height, 1, 3), '[0-9]{3}') THEN CAST(substr(l.height, 1, 3) AS INTEGER) END AS height,
    CASE WHEN strpos(l.name, ' ') = 0 OR substr(l.name, strpos(l.name, ' ') + 1) = '' THEN ''
         ELSE substr(l.name, 1, strpos(l.name, ' ') - 1) END AS player_name,
    CASE WHEN strpos(l.name, ' ') = 0 THEN l.name
         WHEN substr(l.name, strpos(l.name, ' ') + 1) = '' THEN substr(l.name, 1, strpos(l.name, ' ') - 1)
         ELSE substr(l.name, strpos(l.name, ' ') + 1) END AS player_surname
  FROM latest l JOIN club_directory d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
),
valued AS (
  SELECT r.*,
    coalesce(v.market_value_in_eur, round_even(1.0 + 49.0 * ('0x' || substr(md5(concat_ws('|', '42', 'market_value',
      CAST(r.row_seq AS VARCHAR), CAST(r.club_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0, 1)) AS value,
    CAST(DATE '1985-01-01' + CAST(floor(('0x' || substr(md5(concat_ws('|', '42', 'birth_date', CAST(r.row_seq AS VARCHAR))), 1, 8))::BIGINT
      / 4294967296.0 * 6210) AS INTEGER) AS DATE) AS birth
  FROM resolved r LEFT JOIN player_values v
    ON coalesce(v.player_name, '') = r.player_name AND v.player_surname = r.player_surname
),
aged AS (
  SELECT *, floor(((2024 - year(birth)) * 12 + (8 - month(birth)) - CASE WHEN 1 < day(birth) THEN 1 ELSE 0 END) / 12.0) AS age
  FROM valued
),
squads AS (
  SELECT club_id, count(*) AS squad_size, avg(height) AS mean_height, sum(value) AS total_value_m_eur, avg(age) AS mean_age
  FROM aged GROUP BY club_id
),
names AS (
  SELECT d.club_id,
    min(CASE WHEN strpos(m.manager, ' ') > 0 THEN substr(m.manager, 1, strpos(m.manager, ' ') - 1) ELSE m.manager END) AS manager_name,
    min(s.stadium_name) AS stadium_name
  FROM club_directory d
  LEFT JOIN manager_sheet m ON m.club = d.club_name
  LEFT JOIN stadium_sheet s ON s.club = d.club_name
  GROUP BY d.club_id
)
SELECT q.club_id, q.squad_size, q.mean_height, q.total_value_m_eur, q.mean_age, n.manager_name, n.stadium_name
FROM squads q LEFT JOIN names n USING (club_id)
