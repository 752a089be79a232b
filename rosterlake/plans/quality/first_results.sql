-- uses: week_horizon, users_table
WITH first_lineups AS (
    SELECT * FROM matchups
    QUALIFY row_number() OVER (PARTITION BY league_id, week, roster_id ORDER BY fetched_at) = 1
)
SELECT league_id, week, roster_id, u.username, m.matchup_id,
       m.player.key AS player_id, m.player.value AS points,
       coalesce(list_contains(m.starters, m.player.key), false) AS is_starter
FROM (SELECT *, unnest(map_entries(players_points)) AS player FROM first_lineups) m
JOIN week_horizon USING (league_id, week)
JOIN users_table u USING (league_id, roster_id)
