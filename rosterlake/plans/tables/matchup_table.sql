-- uses: game_sides
SELECT * REPLACE (CAST(points_root AS DOUBLE) AS points_root,
                  CAST(points_challenger AS DOUBLE) AS points_challenger)
FROM game_sides
