-- Resolved 'Premier Tier' players with their listed market value, or one drawn from 1..50 with seed 42.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.row_seq, d.club_id,
    CASE WHEN strpos(l.name, ' ') = 0 OR substr(l.name, strpos(l.name, ' ') + 1) = '' THEN ''
         ELSE substr(l.name, 1, strpos(l.name, ' ') - 1) END AS player_name,
    CASE WHEN strpos(l.name, ' ') = 0 THEN l.name
         WHEN substr(l.name, strpos(l.name, ' ') + 1) = '' THEN substr(l.name, 1, strpos(l.name, ' ') - 1)
         ELSE substr(l.name, strpos(l.name, ' ') + 1) END AS player_surname
  FROM latest l JOIN club_directory d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
),
valued AS (
  SELECT r.*, v.market_value_in_eur AS listed
  FROM resolved r LEFT JOIN player_values v
    ON coalesce(v.player_name, '') = r.player_name AND v.player_surname = r.player_surname
)
SELECT row_seq, club_id, player_name, player_surname,
  CASE WHEN listed IS NOT NULL THEN 'listed' ELSE 'imputed' END AS value_source,
  coalesce(listed, round_even(1.0 + 49.0 * ('0x' || substr(md5(concat_ws('|', '42', 'market_value', CAST(row_seq AS VARCHAR), CAST(club_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0, 1)) AS market_value
FROM valued
