-- The last card (highest row_seq) of every (name, club, nation), NULL nations equal.
SELECT row_seq, name, club, nation, league, rating, main_position, alt_positions, pace, shooting, passing,
       dribbling, defending, physicality, height, weight, card_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn
  FROM player_cards
) WHERE rn = 1
