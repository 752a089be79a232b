-- uses: trade_table, results_table, users_table, players_table
SELECT DISTINCT leg.league_id, leg.transaction_id, receiver.username, catalog.player_name,
       leg.player_id, start.week, start.points
FROM trade_table leg
JOIN users_table receiver
  ON receiver.league_id = leg.league_id AND receiver.roster_id = leg.roster_id_to
JOIN players_table catalog ON catalog.player_id = leg.player_id
JOIN results_table start ON start.league_id = leg.league_id AND start.player_id = leg.player_id
WHERE start.is_starter AND start.week >= leg.week
