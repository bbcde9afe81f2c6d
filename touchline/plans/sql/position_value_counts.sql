-- Main positions among the latest 'Premier Tier' cards, most frequent first.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
)
SELECT main_position, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, main_position) AS INTEGER) AS rank
FROM latest WHERE league = 'Premier Tier' AND main_position IS NOT NULL GROUP BY main_position
