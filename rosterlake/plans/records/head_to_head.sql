-- uses: game_sides
SELECT user_id_root AS user_a, user_id_challenger AS user_b, count(*) AS games,
       count(*) FILTER (points_root > points_challenger) AS wins_a,
       count(*) FILTER (points_root < points_challenger) AS wins_b,
       count(*) FILTER (points_root = points_challenger) AS ties,
       CAST(sum(points_root) AS DOUBLE) AS points_a,
       CAST(sum(points_challenger) AS DOUBLE) AS points_b,
       max(season) AS last_season
FROM game_sides
WHERE user_id_root < user_id_challenger
GROUP BY ALL
