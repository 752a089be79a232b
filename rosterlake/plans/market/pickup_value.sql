-- uses: free_agent_table, player_results
SELECT *, CASE WHEN bid > 0 THEN starter_points / bid END AS points_per_bid
FROM (SELECT m.transaction_id, m.league_id, m.week, m.roster_id, m.player_add AS player_id, m.bid,
             count(r.week) AS weeks_held, count(*) FILTER (r.is_starter) AS starts,
             CAST(coalesce(sum(r.points) FILTER (r.is_starter), 0) AS DOUBLE) AS starter_points
      FROM free_agent_table m
      LEFT JOIN player_results r
        ON r.league_id = m.league_id AND r.roster_id = m.roster_id
       AND r.player_id = m.player_add AND r.week >= m.week
      WHERE m.status = 'complete' AND m.player_add IS NOT NULL AND m.roster_id IS NOT NULL
      GROUP BY ALL)
