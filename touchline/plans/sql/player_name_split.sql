-- Given name before the first space, surname after it; a lone name (or empty rest) is the surname.
SELECT row_seq, name,
  CASE WHEN name IS NULL THEN NULL
       WHEN strpos(name, ' ') = 0 OR substr(name, strpos(name, ' ') + 1) = '' THEN ''
       ELSE substr(name, 1, strpos(name, ' ') - 1) END AS player_name,
  CASE WHEN strpos(name, ' ') = 0 THEN name
       WHEN substr(name, strpos(name, ' ') + 1) = '' THEN substr(name, 1, strpos(name, ' ') - 1)
       ELSE substr(name, strpos(name, ' ') + 1) END AS player_surname
FROM player_cards
