-- The five best resolved 'Premier Tier' players per main position by the mean of six attributes; ties kept.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.*, d.club_id FROM latest l JOIN club_directory d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
),
scored AS (
  SELECT main_position, row_seq, club_id, name,
    (pace + shooting + passing + dribbling + defending + physicality) / 6.0 AS score
  FROM resolved
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY main_position ORDER BY score DESC) AS INTEGER) AS rank
  FROM scored WHERE score IS NOT NULL
)
SELECT main_position, row_seq, club_id, name, score, rank FROM ranked WHERE rank <= 5
