-- uses: players_table
SELECT * FROM players_table ORDER BY player_id LIMIT 100
