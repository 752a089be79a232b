SELECT * FROM matchups
QUALIFY row_number() OVER (PARTITION BY league_id, week, roster_id ORDER BY fetched_at DESC) = 1
