-- uses: trade_player_legs, users_table, players_table
SELECT leg.*, u.username, p.player_name
FROM trade_player_legs leg
JOIN users_table u ON u.league_id = leg.league_id AND u.roster_id = leg.roster_id_to
JOIN players_table p ON p.player_id = leg.player_id
