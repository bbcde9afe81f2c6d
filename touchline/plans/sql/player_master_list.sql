-- One row per player over all spellings; cards without a nation join the only nation of their name and club.
WITH spelled AS (SELECT *, regexp_replace(trim(lower(name)), ' +', ' ', 'g') AS name_key, regexp_replace(trim(lower(club)), ' +', ' ', 'g') AS club_key FROM player_cards),
nations AS (SELECT name_key, club_key, min(nation) AS nation FROM spelled GROUP BY ALL HAVING count(DISTINCT nation) = 1),
placed AS (
  SELECT s.*, coalesce(s.nation, n.nation) AS player_nation,
    row_number() OVER (PARTITION BY s.name_key, s.club_key, coalesce(s.nation, n.nation) ORDER BY row_seq DESC) AS rn,
    count(*) OVER (PARTITION BY s.name_key, s.club_key, coalesce(s.nation, n.nation)) AS cards,
    dense_rank() OVER (PARTITION BY s.name_key, s.club_key, coalesce(s.nation, n.nation) ORDER BY s.name, s.club, s.nation) AS spelling
  FROM spelled s LEFT JOIN nations n USING (name_key, club_key)
),
counted AS (SELECT *, max(spelling) OVER (PARTITION BY name_key, club_key, player_nation) AS identities FROM placed)
SELECT row_seq, name, club, player_nation AS nation, league, main_position, identities, cards FROM counted WHERE rn = 1
