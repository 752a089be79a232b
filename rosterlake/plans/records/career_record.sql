-- uses: game_sides
SELECT *, rank() OVER (ORDER BY wins DESC) AS wins_rank
FROM (SELECT username_root AS username,
             count(*) FILTER (points_root > points_challenger) AS wins,
             count(*) FILTER (points_root <= points_challenger) AS losses,
             CAST(sum(points_root) AS DOUBLE) AS points_sum,
             CAST(sum(points_root) AS DOUBLE) / count(*) AS points_mean
      FROM game_sides GROUP BY 1)
