-- uses: users_table
SELECT DISTINCT league_id, username AS team FROM users_table
WHERE roster_id IS NOT NULL AND username IS NOT NULL
