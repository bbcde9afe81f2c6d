-- First three characters of the height text, as centimetres when they are three digits.
SELECT row_seq, substr(height, 1, 3) AS height_text,
  CASE WHEN regexp_full_match(substr(height, 1, 3), '[0-9]{3}') THEN CAST(substr(height, 1, 3) AS INTEGER) END AS height,
  height IS NOT NULL AND NOT regexp_full_match(substr(height, 1, 3), '[0-9]{3}') AS violation
FROM player_cards
