-- uses: player_results
SELECT * REPLACE (CAST(points AS DOUBLE) AS points) FROM player_results
