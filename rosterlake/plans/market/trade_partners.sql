-- uses: completed_trade_legs, users_table
SELECT least(giver.user_id, taker.user_id) AS user_a,
       greatest(giver.user_id, taker.user_id) AS user_b,
       count(DISTINCT t.transaction_id) AS trades, count(DISTINCT t.league_id) AS leagues,
       count(t.player_id) FILTER (taker.user_id < giver.user_id) AS players_to_a,
       count(t.player_id) FILTER (taker.user_id > giver.user_id) AS players_to_b
FROM completed_trade_legs t
JOIN users_table giver ON giver.league_id = t.league_id AND giver.roster_id = t.roster_id_from
JOIN users_table taker ON taker.league_id = t.league_id AND taker.roster_id = t.roster_id_to
WHERE giver.user_id <> taker.user_id
GROUP BY 1, 2
HAVING count(DISTINCT t.transaction_id) >= 2
