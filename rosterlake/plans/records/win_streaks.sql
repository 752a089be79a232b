-- uses: game_sides
WITH numbered AS (
    SELECT user_id_root AS user_id, points_root > points_challenger AS won,
           row_number() OVER (PARTITION BY user_id_root ORDER BY season, week, league_id,
                              roster_id_root, roster_id_challenger) AS game
    FROM game_sides
), runs AS (
    SELECT user_id, won, count(*) AS length, max(game) AS last_game
    FROM (SELECT *, game - row_number() OVER (PARTITION BY user_id, won ORDER BY game) AS run
          FROM numbered)
    GROUP BY user_id, won, run
)
SELECT user_id, max(last_game) AS games,
       coalesce(max(length) FILTER (won), 0) AS longest_wins,
       coalesce(max(length) FILTER (NOT won), 0) AS longest_losses,
       arg_max(CASE WHEN won THEN length ELSE -length END, last_game) AS current_streak
FROM runs
GROUP BY user_id
