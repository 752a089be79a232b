-- uses: current_transactions, week_horizon, league_settings
SELECT t.*, l.season, l.bids_count
FROM current_transactions t
JOIN week_horizon h ON h.league_id = t.league_id AND h.week = t.week
JOIN league_settings l ON l.league_id = t.league_id
