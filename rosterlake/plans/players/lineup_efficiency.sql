-- uses: player_results, players_table
WITH ranked AS (
    SELECT league_id, week, roster_id, is_starter, coalesce(points, 0) AS scored,
           row_number() OVER (spot ORDER BY coalesce(points, 0) DESC)
               <= count(*) FILTER (is_starter) OVER spot AS is_best
    FROM player_results LEFT JOIN players_table USING (player_id)
    WINDOW spot AS (PARTITION BY league_id, week, roster_id, position)
), weekly AS (
    SELECT league_id, roster_id, week,
           coalesce(sum(scored) FILTER (is_starter), 0) AS started,
           coalesce(sum(scored) FILTER (is_best), 0) AS best,
           coalesce(sum(scored) FILTER (NOT is_starter), 0) AS bench
    FROM ranked GROUP BY ALL
)
SELECT league_id, roster_id, count(*) AS weeks,
       CAST(sum(started) AS DOUBLE) AS started_points,
       CAST(sum(best) AS DOUBLE) AS best_points,
       CAST(sum(bench) AS DOUBLE) AS bench_points,
       count(*) FILTER (started = best) AS perfect_weeks,
       CASE WHEN best_points > 0 THEN started_points / best_points END AS efficiency
FROM weekly
GROUP BY league_id, roster_id
