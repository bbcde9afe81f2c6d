-- Card rows per non-NULL nation and their share of the cards that have a nation.
SELECT nation, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM player_cards WHERE nation IS NOT NULL GROUP BY nation
