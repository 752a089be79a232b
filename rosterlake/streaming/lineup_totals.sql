-- uses: current_lineups
SELECT league_id, week, roster_id, matchup_id, fetched_at,
       list_sum([coalesce(player.value, 0) FOR player IN map_entries(players_points)
                 IF list_contains(starters, player.key)]) AS points
FROM current_lineups
