-- uses: matchup_table
SELECT league_id, season, week, matchup_id, roster_id_root, roster_id_challenger,
       username_root, username_challenger, points_root, points_challenger,
       CASE WHEN points_root > points_challenger THEN 'win' ELSE 'loss' END AS result
FROM matchup_table
