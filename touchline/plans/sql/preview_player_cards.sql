-- The three cards with the smallest row_seq.
SELECT CAST(row_number() OVER (ORDER BY row_seq) AS INTEGER) AS position, row_seq, name, club, nation, league, rating, main_position
FROM (SELECT * FROM player_cards ORDER BY row_seq LIMIT 3)
