-- uses: users_table, game_sides, player_results, free_agent_table, trade_table
SELECT league_id, roster_id, season, user_id, username,
       (SELECT count(*) FROM game_sides g
        WHERE g.league_id = u.league_id AND g.roster_id_root = u.roster_id) AS games,
       (SELECT count(DISTINCT player_id) FROM player_results r
        WHERE r.league_id = u.league_id AND r.roster_id = u.roster_id AND r.is_starter)
           AS players_started,
       (SELECT count(*) FROM free_agent_table m
        WHERE m.league_id = u.league_id AND m.roster_id = u.roster_id) AS moves,
       (SELECT count(DISTINCT transaction_id) FROM trade_table t
        WHERE t.league_id = u.league_id AND u.roster_id IN (t.roster_id_to, t.roster_id_from))
           AS trades
FROM users_table u
WHERE roster_id IS NOT NULL AND season >= 2019
