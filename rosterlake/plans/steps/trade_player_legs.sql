-- uses: trade_table
SELECT * EXCLUDE (waiver_amount) FROM trade_table WHERE player_id IS NOT NULL
