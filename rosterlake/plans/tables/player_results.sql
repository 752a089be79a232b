-- uses: current_lineups, week_horizon, users_table
SELECT league_id, week, u.user_id, u.username, roster_id, m.matchup_id,
       m.player.key AS player_id, m.player.value AS points,
       coalesce(list_contains(m.starters, m.player.key), false) AS is_starter, u.season
FROM (SELECT league_id, week, roster_id, matchup_id, starters,
             unnest(map_entries(players_points)) AS player
      FROM current_lineups) m
JOIN week_horizon USING (league_id, week)
JOIN users_table u USING (league_id, roster_id)
