-- uses: current_lineups
SELECT league_id, week, roster_id, matchup_id, unnest(map_keys(players_points)) AS player_id,
       CAST(unnest(map_values(players_points)) AS DOUBLE) AS points
FROM current_lineups
