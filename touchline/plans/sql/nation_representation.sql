-- Players per nation among the resolved 'Premier Tier' players, with share and distinct clubs.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.*, d.club_id FROM latest l JOIN club_directory d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
)
SELECT nation, count(*) AS players, count(*) / sum(count(*)) OVER () AS share, count(DISTINCT club_id) AS clubs
FROM resolved GROUP BY nation
