-- uses: completed_trade_legs, player_results
WITH valued AS (
    SELECT *, (SELECT coalesce(sum(r.points), 0) FROM player_results r
               WHERE r.league_id = t.league_id AND r.roster_id = t.roster_id_to
                 AND r.player_id = t.player_id AND r.week >= t.week AND r.is_starter) AS worth
    FROM completed_trade_legs t
), sides AS (
    SELECT *, roster_id_to AS roster_id, 1 AS direction FROM valued
    UNION ALL SELECT *, roster_id_from, -1 FROM valued
)
SELECT league_id, transaction_id, roster_id,
       count(player_id) FILTER (direction = 1) AS players_in,
       count(player_id) FILTER (direction = -1) AS players_out,
       CAST(coalesce(sum(worth) FILTER (direction = 1), 0) AS DOUBLE) AS points_in,
       CAST(coalesce(sum(worth) FILTER (direction = -1), 0) AS DOUBLE) AS points_out,
       CAST(sum(worth * direction) AS DOUBLE) AS net_points,
       CAST(coalesce(sum(CAST(waiver_amount AS BIGINT) * direction), 0) AS BIGINT) AS net_budget
FROM sides
WHERE roster_id IS NOT NULL
GROUP BY ALL
