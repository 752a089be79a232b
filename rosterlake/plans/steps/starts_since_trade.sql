-- uses: trade_table, results_table
SELECT DISTINCT league_id, player_id, leg.transaction_id, leg.roster_id_to, leg.week AS trade_week,
       start.week, start.points
FROM trade_table leg JOIN results_table start USING (league_id, player_id)
WHERE start.is_starter AND start.week >= leg.week
