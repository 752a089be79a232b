-- uses: users_table
SELECT DISTINCT league_id, season, user_id, username FROM users_table
