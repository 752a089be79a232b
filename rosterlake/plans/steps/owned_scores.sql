-- uses: current_lineups, week_horizon, users_table, player_results
SELECT league_id, week, roster_id, u.season, user_id, username, matchup_id,
       CAST(points AS DOUBLE) AS points
FROM current_lineups
JOIN week_horizon USING (league_id, week)
JOIN users_table u USING (league_id, roster_id)
LEFT JOIN (SELECT league_id, week, roster_id, coalesce(sum(points), 0) AS points
           FROM player_results WHERE is_starter GROUP BY ALL) USING (league_id, week, roster_id)
