-- uses: game_sides
SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY wins DESC, points_for DESC, roster_id)
              AS position
FROM (SELECT league_id, season, roster_id_root AS roster_id, user_id_root AS user_id,
             count(*) FILTER (points_root > points_challenger) AS wins,
             count(*) FILTER (points_root <= points_challenger) AS losses,
             CAST(sum(points_root) AS DOUBLE) AS points_for,
             CAST(sum(points_challenger) AS DOUBLE) AS points_against
      FROM game_sides GROUP BY ALL)
