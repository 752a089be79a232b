-- uses: game_sides
WITH elsewhere AS (
    SELECT own.league_id, own.roster_id_root, own.roster_id_challenger,
           CAST(sum(other.points_root) AS DOUBLE) / count(*) AS usual
    FROM (SELECT DISTINCT league_id, roster_id_root, roster_id_challenger FROM game_sides) own
    JOIN game_sides other
      ON other.league_id = own.league_id AND other.roster_id_root = own.roster_id_challenger
    WHERE other.roster_id_challenger <> own.roster_id_root
    GROUP BY ALL
)
SELECT league_id, roster_id_root AS roster_id, count(*) AS games,
       CAST(sum(points_challenger) AS DOUBLE) / count(*) AS mean_against,
       avg(usual) AS opponents_mean_elsewhere,
       avg(points_challenger - usual) AS bad_luck
FROM game_sides LEFT JOIN elsewhere USING (league_id, roster_id_root, roster_id_challenger)
GROUP BY ALL
