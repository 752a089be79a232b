-- uses: team_scores
SELECT * REPLACE (CAST(points AS DOUBLE) AS points) FROM team_scores
