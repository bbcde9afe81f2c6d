-- Card rows per (name, club, nation) with no NULL among the three.
SELECT name, club, nation, count(*) AS copies
FROM player_cards WHERE name IS NOT NULL AND club IS NOT NULL AND nation IS NOT NULL
GROUP BY name, club, nation
