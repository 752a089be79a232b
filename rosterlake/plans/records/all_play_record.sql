-- uses: team_scores, game_sides
SELECT league_id, roster_id,
       CAST(sum(below) AS BIGINT) AS all_play_wins,
       CAST(sum(rivals - below - above) AS BIGINT) AS all_play_ties,
       CAST(sum(above) AS BIGINT) AS all_play_losses,
       coalesce(sum(below / nullif(rivals, 0)), 0) AS expected_wins,
       (SELECT count(*) FROM game_sides g
        WHERE g.league_id = w.league_id AND g.roster_id_root = w.roster_id
          AND g.points_root > g.points_challenger) AS wins
FROM (SELECT league_id, roster_id,
             rank() OVER (PARTITION BY league_id, week ORDER BY points) - 1 AS below,
             rank() OVER (PARTITION BY league_id, week ORDER BY points DESC) - 1 AS above,
             count(*) OVER (PARTITION BY league_id, week) - 1 AS rivals
      FROM team_scores) w
GROUP BY league_id, roster_id
