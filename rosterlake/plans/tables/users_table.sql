-- uses: league_settings
SELECT DISTINCT u.league_id, l.season, u.user_id, u.display_name AS username, r.roster_id
FROM league_users u
JOIN league_settings l ON l.league_id = u.league_id
LEFT JOIN rosters r ON r.league_id = u.league_id AND r.owner_id = u.user_id
