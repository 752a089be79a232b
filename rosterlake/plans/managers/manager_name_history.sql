-- uses: users_table
SELECT user_id, username, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT league_id) AS leagues,
       count(*) OVER (PARTITION BY user_id) AS names,
       count(*) OVER (PARTITION BY username) AS bearers
FROM users_table
WHERE username IS NOT NULL
GROUP BY user_id, username
