-- uses: player_results, players_table
SELECT league_id, position,
       CAST(row_number() OVER (PARTITION BY league_id, position ORDER BY sum(best) DESC, player_id)
            AS INTEGER) AS place,
       player_id, player_name, CAST(sum(best) AS DOUBLE) AS points, count(*) AS weeks
FROM (SELECT league_id, week, player_id, max(points) AS best
      FROM player_results WHERE points IS NOT NULL GROUP BY ALL)
JOIN players_table USING (player_id)
WHERE position IS NOT NULL
GROUP BY league_id, position, player_id, player_name
QUALIFY place <= 5
