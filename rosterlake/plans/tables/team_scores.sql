-- uses: player_results
SELECT season, league_id, week, user_id, username, roster_id, matchup_id,
       coalesce(sum(points), 0) AS points
FROM player_results
WHERE is_starter AND matchup_id IS NOT NULL AND username IS NOT NULL
GROUP BY ALL
