-- uses: trade_table
SELECT * EXCLUDE (player_id) FROM trade_table WHERE player_id IS NULL
