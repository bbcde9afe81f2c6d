-- Latest cards of the league 'Premier Tier' paired with every directory club of the same name.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
)
SELECT l.row_seq, l.name, l.club, d.club_id
FROM latest l JOIN club_directory d ON d.club_name = l.club
WHERE l.league = 'Premier Tier'
