-- uses: player_results, players_table
SELECT CAST(3 - grouping(season) - grouping(position) - grouping(week) AS INTEGER) AS level,
       season, position, week, count(*) AS starts, count(DISTINCT user_id) AS managers,
       CAST(coalesce(sum(points), 0) AS DOUBLE) AS points_sum,
       CAST(sum(points) AS DOUBLE) / count(points) AS points_mean
FROM (SELECT season, coalesce(position, 'unknown') AS position, week, user_id, points
      FROM player_results LEFT JOIN players_table USING (player_id) WHERE is_starter)
GROUP BY ROLLUP (season, position, week)
